"""Remove long word sequences that occur more than once in a corpus.

Every window of 35 words is assigned to the smallest hash among its 5-word
sequences, its minimiser.  Consecutive windows with the same minimiser travel as
one packed string to that minimiser's bucket; equal windows have equal
minimisers, so each bucket can sort and count its windows alone.

Strings equal inside one map batch are merged before the shuffle.  Very frequent 5-word
sequences are no minimisers, so a window that only touches a common passage travels by words
of its own surroundings.  A window inside such a passage has no other sequences; it travels by a
minimiser of 20 words, and the strings of all copies of the passage are equal and merged.  So
no bucket gathers a large share of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.llm.words import hash_words, slices, sliding_min, texts_of, window_hashes

WINDOW = 35
GRAM = 5
LONG_GRAM = 20
BUCKET_BYTES = 8 << 20
"""Packed text that one bucket group should hold."""
FLUSH_BYTES = 16 << 20
"""Input text whose strings are merged and sent together."""
SAMPLE_DOCS = 20_000
"""Rows read to find very frequent sequences; it decides only how windows travel."""
HOT_SHARE = 500
"""A sequence is very frequent if it occurs more than once in so many sampled rows."""

_SENT = "target int, docs array<bigint>, texts array<bigint>, starts array<int>, ends array<int>, packed binary"
_SPANS = "doc_id bigint, text_key bigint, begin int, stop int"
_MANY = -1
_NO_GRAM = np.uint64(2**64 - 1)


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def _strings(texts: list[bytes], window: int, hot: np.ndarray):
    """Words, and first window, last window and bucket of each packed string."""
    words = hash_words(texts)
    grams = window_hashes(words.hash, GRAM)
    if len(hot):
        grams = np.where(np.isin(grams, hot), _NO_GRAM, grams)
    mins = sliding_min(grams, window - GRAM + 1)
    at = np.flatnonzero(words.left[: len(mins)] >= window)
    if not len(at):
        return words, at, at, mins[:0]
    value, doc = mins[at], words.doc[at]
    common = value == _NO_GRAM
    if common.any():
        value = np.where(common, sliding_min(window_hashes(words.hash, LONG_GRAM), window - LONG_GRAM + 1)[at], value)
    new = np.ones(len(at), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    begins = np.flatnonzero(new)
    return words, at[begins], at[np.append(begins[1:], len(at)) - 1], value[begins]


def merge_spans(doc: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Spans of the same document that touch or overlap, joined."""
    order = np.lexsort((start, text, doc))
    doc, text, start, end = doc[order], text[order], start[order], end[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (text[1:] != text[:-1])
    part = np.cumsum(new)
    # positions are made to rise from document to document, so that one running maximum serves all
    shift = part * (int(end.max(initial=0)) + 1)
    reached = np.maximum.accumulate(end + shift)
    new[1:] |= (start + shift)[1:] > reached[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return [doc[first], text[first], start[first], (reached - shift)[last]]


def _scatter(window: int, targets: int, hot: np.ndarray):
    def send(strings: dict, found: list, pack) -> pa.RecordBatch:
        """One row for each target, and one with the spans already known to repeat."""
        rows: dict = {c: [] for c in ("target", "docs", "texts", "starts", "ends", "packed")}
        keys = list(strings)
        bucket, doc, text, start, end = np.array(list(strings.values()), np.int64).reshape(-1, 5).T
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        for part in np.split(order, cuts[1:]) if len(order) else []:
            row = (int(bucket[part[0]]), doc[part], text[part], start[part], end[part], pack(b"\n".join([keys[i] for i in part])))
            for column, value in zip(rows.values(), row):
                column.append(value)
        if found:
            doc, text, start, end = merge_spans(*np.array(found, np.int64).T)
            for column, value in zip(rows.values(), (int(text[0] % targets), doc, text, start, end, None)):
                column.append(value)
        kinds = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds)], names=list(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        strings, found, size = {}, [], 0
        for batch in batches:
            texts = texts_of(batch.column("text"))
            ids = [-1 if x is None else x for x in batch.column("doc_id").to_pylist()]
            hashes = batch.column("text_key").to_pylist()
            for a, b in slices(texts):
                plain = [b" ".join(t.split()) for t in texts[a:b]]
                words, first, last, bucket = _strings(plain, window, hot)
                doc = words.doc[first]
                begin = first - words.first[doc]
                count = last - first + window
                bucket = (bucket % np.uint64(targets)).tolist()
                left, right = words.start[first].tolist(), words.end[last + window - 1].tolist()
                data = words.data
                for i, (d, s, n) in enumerate(zip(doc.tolist(), begin.tolist(), count.tolist())):
                    string = data[left[i] : right[i]]
                    known = strings.get(string)
                    if known is None:
                        strings[string] = [bucket[i], ids[a + d], hashes[a + d], s, 0]
                        continue
                    found.append((ids[a + d], hashes[a + d], s, s + n))
                    if known[4] != _MANY:
                        found.append((known[1], known[2], known[3], known[3] + n))
                        known[4] = _MANY
                size += sum(map(len, plain))
                if size >= FLUSH_BYTES:
                    yield send(strings, found, pack)
                    strings, found, size = {}, [], 0
        if strings or found:
            yield send(strings, found, pack)

    return run


def _count(window: int):
    """Windows of one target that occur at least twice, as spans of their documents."""

    def run(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        packed = table.column("packed").to_pylist()
        flat = lambda name, rows: table.column(name).take(pa.array(rows, pa.int64())).combine_chunks().flatten().to_numpy(zero_copy_only=False) if rows else np.zeros(0, np.int64)
        sent = [i for i, x in enumerate(packed) if x is not None]
        known = [i for i, x in enumerate(packed) if x is None]
        out = [[flat(c, known) for c in ("docs", "texts", "starts", "ends")]]
        if sent:
            strings = [s for i in sent for s in unpack(packed[i]).split(b"\n")]
            docs, texts, starts, ends = (flat(c, sent) for c in ("docs", "texts", "starts", "ends"))
            parts = []
            for a, b in slices(strings):
                words = hash_words(strings[a:b])
                one = window_hashes(words.hash, window)
                at = np.flatnonzero(words.left[: len(one)] >= window)
                string = words.doc[at]
                parts.append((one[at], window_hashes(words.hash, window, 0xA0761D6478BD642F)[at], string + a, at - words.first[string]))
            one, two, string, place = map(np.concatenate, zip(*parts))
            many = ends[string] == _MANY
            order = np.argsort(one, kind="stable")
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
            group = np.cumsum(new) - 1
            twice = np.bincount(group, 1 + many[order]) > 1
            repeated = np.zeros(len(order), bool)
            repeated[order] = twice[group]
            at = np.flatnonzero(repeated & ~many)
            if len(at):
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(at) != 1) | (np.diff(string[at]) != 0)
                begins = np.flatnonzero(new)
                last = at[np.append(begins[1:], len(at)) - 1]
                at = at[begins]
                s = string[at]
                out.append([docs[s], texts[s], starts[s] + place[at], starts[s] + place[last] + window])
        columns = merge_spans(*(np.concatenate(c).astype(np.int64) for c in zip(*out)))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.table([pa.array(c.astype(np.int64)).cast(k) for c, k in zip(columns, kinds)], names=["doc_id", "text_key", "begin", "stop"])

    return run


def frequent_grams(docs: DataFrame, rows: int) -> np.ndarray:
    """Sequences of ``GRAM`` words found in a large share of at most about ``SAMPLE_DOCS`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text"))
            for a, b in slices(texts):
                value, n = np.unique(window_hashes(hash_words(texts[a:b]).hash, GRAM), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["value", "n"])

    part = docs.select("text").sample(min(1.0, SAMPLE_DOCS / max(rows, 1)), seed=1)
    counts = part.mapInArrow(run, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n"))
    hot = counts.where(F.col("n") > max(20, min(rows, SAMPLE_DOCS) / HOT_SHARE)).select("value").collect()
    return np.array([r[0] for r in hot], np.int64).view(np.uint64)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word spans covered by windows that occur at least twice in ``text``.

    ``docs`` has ``doc_id`` and ``text``; the result has ``doc_id`` (-1 for null),
    ``text_key``, ``begin`` and ``stop`` (exclusive).  Spans of a document may overlap.
    """
    spark = docs.sparkSession
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    hot = frequent_grams(docs, rows)
    targets = max(8 * int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * (size or 0) // BUCKET_BYTES)
    sent = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key")).mapInArrow(_scatter(window, targets, hot), _SENT)
    return sent.groupBy("target").applyInArrow(_count(window), _SPANS)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(texts_of(batch.column("text")), batch.column("spans").to_pylist()):
            words = text.split()
            counts.append(len(words))
            if spans:
                drop = np.zeros(len(words), bool)
                for span in spans:
                    drop[span["begin"] : span["stop"]] = True
                words = [words[i] for i in np.flatnonzero(~drop).tolist()]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words that repeated windows cover.

    Returns one row for each input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by one space.  Every copy of a repeated
    window goes, repeated rows included; null and empty texts have no words.
    Rows with the same id are separate documents.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = (
        repeated_spans(docs, window)
        .distinct()
        .groupBy(F.col("doc_id").alias("span_doc"), F.col("text_key").alias("span_text"))
        .agg(F.collect_list(F.struct("begin", "stop")).alias("spans"))
    )
    same = (F.coalesce("doc_id", F.lit(-1)) == F.col("span_doc")) & (text_key(F.col("text")) == F.col("span_text"))
    joined = docs.join(spans, same, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest of what is left of every document once repeated windows are removed."""
    found = remove_repeated_windows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
