"""Find passages of at least 50 words that occur more than once, with sparse suffix arrays.

A full suffix array keeps every word position of the corpus.  Here only positions
chosen by content stay: the minimisers of all stretches of 25 words, so equal passages
keep the same positions.  Each kept position is sorted twice across the cluster: by the
words that follow it, and by the words before it, read backwards.  Neighbours in the
first order show how far a match reaches to the right, in the second how far to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.llm.words import hash_words, slices, sliding_min, texts_of, window_hashes
from eventkit.session import checkpoint_root

PASSAGE = 50
GRAM = 4
_SUFFIXES = "suffix binary, doc_id bigint, text_key bigint, place int"
_FOUND = "doc_id bigint, text_key bigint, begin int, stop int, edge binary"
_HEAD = 9
"""Bytes of a suffix before its context: the direction, and the hash of the words that must be equal."""


def _suffixes(passage: int):
    """Kept positions with the hash of the next words and 16-bit marks of the words beyond.

    A passage and the words that all matches share leave ``reach`` words on either side.
    """
    reach = passage // 2 - 1
    shared = passage - reach

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids, keys = texts_of(batch.column("text")), batch.column("doc_id"), batch.column("text_key")
            for a, b in slices(texts):
                words = hash_words(texts[a:b])
                grams, left = window_hashes(words.hash, GRAM), words.left
                least = sliding_min(grams, reach + 1)
                least = np.where(left[: len(least)] >= passage, least, 0)
                padded = np.concatenate([np.zeros(reach, np.uint64), least, np.zeros(len(grams) - len(least), np.uint64)])
                at = np.flatnonzero(~sliding_min(~padded, reach + 1) == grams) if len(least) else np.zeros(0, np.int64)
                if not len(at):
                    continue
                doc = words.doc[at]
                marks = np.concatenate([np.zeros(reach, ">u2"), (words.hash % np.uint64(65535) + np.uint64(1)).astype(">u2"), np.zeros(reach, ">u2")])
                steps = np.arange(reach)
                after = np.where(steps < (left[at] - shared)[:, None], marks[np.minimum(at[:, None] + shared + steps + reach, len(marks) - 1)], 0)
                before = np.where(steps < (at - words.first[doc])[:, None], marks[at[:, None] - 1 - steps + reach], 0)
                head = window_hashes(words.hash, shared)[at].astype(">u8")
                width = _HEAD + 2 * reach
                rows = np.empty((2, len(at), width), np.uint8)
                rows[0, :, 0], rows[1, :, 0] = 0, 1
                rows[:, :, 1:_HEAD] = head.view(np.uint8).reshape(-1, 8)
                rows[0, :, _HEAD:] = np.ascontiguousarray(after.astype(">u2")).view(np.uint8)
                rows[1, :, _HEAD:] = np.ascontiguousarray(before.astype(">u2")).view(np.uint8)
                suffix = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), 2 * len(at), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())
                row = pa.array(np.tile(doc, 2) + a)
                place = pa.array(np.tile(at - words.first[doc], 2), pa.int32())
                yield pa.RecordBatch.from_arrays([suffix, ids.take(row), keys.take(row), place], names=["suffix", "doc_id", "text_key", "place"])

    return run


def _common(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Equal words of two suffixes' contexts from their start; -1 where the shared words differ."""
    a, b = (np.ascontiguousarray(x[:, _HEAD:]).view(">u2") for x in (one, two))
    differ = (a != b) | (a == 0)
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])
    return np.where((one[:, :_HEAD] == two[:, :_HEAD]).all(axis=1), common, -1)


def _span(suffix: np.ndarray, place, common, shared: int):
    """First word and end of a match, by direction."""
    backward = suffix[:, 0] == 1
    return place - np.where(backward, common, 0), place + shared + np.where(backward, 0, common)


def _neighbours(passage: int):
    """Matches of sorted suffixes with the rows beside them, and the outermost rows of the partition."""
    shared = passage - (passage // 2 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _FOUND.split(", ")]

        def rows(part: pa.Table, begin, stop, edge) -> pa.RecordBatch:
            columns = [part.column(c).combine_chunks() for c in ("doc_id", "text_key")]
            return pa.RecordBatch.from_arrays([*columns, pa.array(begin, pa.int32()), pa.array(stop, pa.int32()), edge], names=names)

        def edge(part: pa.Table, last: bool) -> pa.RecordBatch:
            return rows(part, part.column("place").to_numpy(), [int(last)], part.column("suffix").combine_chunks().cast(pa.binary()))

        held, before = None, -1  # the last row so far, and what it has in common with the row before it
        for batch in batches:
            if not batch.num_rows:
                continue
            part = pa.Table.from_batches([batch])
            if held is None:
                yield edge(part.slice(0, 1), False)
            else:
                part = pa.concat_tables([held, part])
            suffix = np.frombuffer(b"".join(part.column("suffix").to_pylist()), np.uint8).reshape(part.num_rows, -1)
            common = _common(suffix[:-1], suffix[1:])
            best = np.maximum(np.append(before, common), np.append(common, -1))
            full = np.flatnonzero(best[:-1] >= 0)
            if len(full):
                begin, stop = _span(suffix[full], part.column("place").to_numpy()[full], best[full], shared)
                yield rows(part.take(pa.array(full)), begin, stop, pa.nulls(len(full), pa.binary()))
            held, before = part.slice(part.num_rows - 1), common[-1] if len(common) else before
        if held is not None:
            if before >= 0:
                suffix = np.frombuffer(held.column("suffix")[0].as_py(), np.uint8)[None]
                begin, stop = _span(suffix, held.column("place").to_numpy(), np.array([before]), shared)
                yield rows(held, begin, stop, pa.nulls(1, pa.binary()))
            yield edge(held, True)

    return run


def _across_partitions(edges: list, passage: int) -> list[tuple]:
    """Matches between the last row of a partition and the first of the next."""
    shared, out = passage - (passage // 2 - 1), []
    edges = sorted(edges, key=lambda r: (bytes(r.edge), r.doc_id is not None, r.doc_id, r.text_key, r.begin, r.stop))
    for one, two in zip(edges, edges[1:]):
        a, b = (np.frombuffer(bytes(r.edge), np.uint8)[None] for r in (one, two))
        common = _common(a, b)
        if common[0] >= 0 and (one.doc_id, one.text_key, one.begin) != (two.doc_id, two.text_key, two.begin):
            for r, suffix in ((one, a), (two, b)):
                begin, stop = _span(suffix, r.begin, common, shared)
                out.append((r.doc_id, r.text_key, int(begin[0]), int(stop[0])))
    return out


def _merge(passage: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column("spans").to_pylist():
                some: list[list[int]] = []
                for begin, stop in sorted((s["begin"], s["stop"]) for s in spans):
                    if some and begin <= some[-1][1]:
                        some[-1][1] = max(some[-1][1], stop)
                    else:
                        some.append([begin, stop])
                merged.append([{"begin": a, "stop": b} for a, b in some if b - a >= passage])
            words = pa.array([sum(s["stop"] - s["begin"] for s in some) for some in merged], pa.int64())
            kind = pa.list_(pa.struct([("begin", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), words, pa.array(merged, kind)], names=["doc_id", "n_repeated_words", "passages"])

    return run


def repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Documents that share a passage of at least ``passage`` words with another place.

    Returns ``doc_id``, ``n_repeated_words`` and ``passages``, an array of ``begin`` and
    ``stop`` (exclusive) in words, for those documents only.  The other place may be in the same
    document or a repeated row.  Matches that touch are one passage; each of its words lies
    in a repeat of more than half of ``passage`` words.  Null and empty texts share nothing.
    Rows that are equal in id and text give one row.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_key"))
    order = ["suffix", "doc_id", "text_key", "place"]
    suffixes = rows.mapInArrow(_suffixes(passage), _SUFFIXES).repartitionByRange(*order).sortWithinPartitions(*order)
    found = suffixes.mapInArrow(_neighbours(passage), _FOUND).checkpoint()
    # two rows for each partition of the sort
    edges = _across_partitions(found.where(F.col("edge").isNotNull()).collect(), passage)
    matches = found.where(F.col("edge").isNull()).drop("edge").union(spark.createDataFrame(edges, "doc_id bigint, text_key bigint, begin int, stop int"))
    spans = matches.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("begin", "stop")).alias("spans"))
    merged = spans.select("doc_id", "spans").mapInArrow(_merge(passage), "doc_id bigint, n_repeated_words bigint, passages array<struct<begin: int, stop: int>>")
    return merged.where("n_repeated_words > 0")


def documents_with_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
