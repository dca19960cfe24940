"""Near-duplicate documents by SimHash fingerprints that differ in at most three bits.

The 64 bits are cut into blocks of 23, 23 and 18.  Fingerprints with at most three
different bits differ in at most one bit within each of two blocks.  The codewords
of the perfect (23, 12) Golay code serve as anchors of a block: every value lies
within three bits of exactly one of them.  A fingerprint is at home at its nearest
pair of anchors and visits all pairs within four bits, so of any two linked
fingerprints one visits the other's home, where the two are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.llm.components import connected_components
from eventkit.llm.words import slices, texts_of
from eventkit.session import checkpoint_root

SHINGLE = 3
MAX_BITS = 3
SEED = 42

CODE_LENGTH, CODE_BITS, COVERING_RADIUS = 23, 12, 3
GENERATOR = 0b110001110101
"""Generator polynomial of the binary Golay code."""
BLOCKS = ((0, 23), (23, 23), (46, 18))

_LANES = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], np.uint64)
"""The bits of a byte, each in a byte of its own."""


def _shingle_hashes(text: bytes, length: int) -> list[int]:
    words = text.lower().split()
    plain = b" ".join(words)
    if len(words) <= length:
        return [xxhash.xxh64_intdigest(plain, SEED)] if words else []
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 0x20)
    starts = [0, *(spaces[: len(words) - length] + 1).tolist()]
    ends = [*spaces[length - 1 :].tolist(), len(plain)]
    digest = xxhash.xxh64_intdigest
    return [digest(plain[a:b], SEED) for a, b in zip(starts, ends)]


def fingerprints_of(texts: list[bytes], length: int = SHINGLE) -> np.ndarray:
    """SimHash of each text: a bit is set if over half of the shingle hashes have it."""
    out = np.zeros(len(texts), np.uint64)
    for a, b in slices(texts):
        each = [_shingle_hashes(t, length) for t in texts[a:b]]
        counts = np.array([len(h) for h in each])
        full = np.flatnonzero(counts)
        if not len(full):
            continue
        hashes = np.array([h for some in each for h in some], np.uint64).view(np.uint8).reshape(-1, 8)
        begins = np.cumsum(counts)[full] - counts[full]
        parts = -(-counts[full] // 255)  # sums of up to 255 bits fit in a byte
        first = np.cumsum(parts) - parts
        at = np.repeat(begins, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
        bits = np.stack([np.add.reduceat(_LANES[hashes[:, k]], at) for k in range(8)], axis=1).view(np.uint8)
        sums = np.add.reduceat(bits.astype(np.int64), first, axis=0)
        out[a + full] = np.packbits(2 * sums > counts[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, length: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fingerprint`` of each row; texts without words get 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(fingerprints_of(texts_of(batch.column("text")), length).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), found], names=["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_key"))
    return rows.mapInArrow(run, "doc_id bigint, text_key bigint, fingerprint bigint")


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values by the generator polynomial; codewords have 0."""
    values = values.copy()
    for bit in range(CODE_LENGTH - 1, CODE_BITS - 2, -1):
        values ^= np.where(values >> bit & 1, GENERATOR << (bit - (CODE_BITS - 1)), 0)
    return values


def _anchor_table() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome the differences to all anchors within one bit more than the covering
    radius, nearest first, and their number."""
    errors = np.array([sum(1 << i for i in c) for n in range(COVERING_RADIUS + 2) for c in combinations(range(CODE_LENGTH), n)])
    syndromes = _syndromes(errors)
    order = np.argsort(syndromes, kind="stable")
    sizes = np.bincount(syndromes, minlength=1 << (CODE_LENGTH - CODE_BITS))
    table = np.full((len(sizes), sizes.max()), -1)
    table[syndromes[order], np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = errors[order]
    return table, sizes


def _anchors(visits: bool):
    """Home anchor pairs of fingerprints, or all pairs that they visit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sizes = _anchor_table()
        for batch in batches:
            whole = batch.column(0).to_numpy()
            for begin in range(0, len(whole), 4096):
                value = whole[begin : begin + 4096]
                near = []
                for low, width in BLOCKS:
                    block = (value.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
                    differences = table[_syndromes(block)][:, : None if visits else 1]
                    near.append(np.where(differences < 0, -1, (block[:, None] ^ differences) >> (CODE_LENGTH - CODE_BITS)))
                keys, rows = [], []
                for k, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2)):
                    row, one, two = np.nonzero((near[i] >= 0)[:, :, None] & (near[j] >= 0)[:, None, :])
                    keys.append((k << 2 * CODE_BITS) + (near[i][row, one] << CODE_BITS) + near[j][row, two])
                    rows.append(row)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(value[np.concatenate(rows)])], names=["anchor", "fingerprint"])

    return run


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of different values of ``fingerprint`` with at most ``max_bits`` different bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"anchors cover differences of up to {MAX_BITS} bits")
    schema = "anchor bigint, fingerprint bigint"
    home = distinct.mapInArrow(_anchors(False), schema).withColumnRenamed("fingerprint", "a")
    visit = distinct.mapInArrow(_anchors(True), schema).withColumnRenamed("fingerprint", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return home.join(visit, "anchor").where(close).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, length: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint``, ``group`` and ``component_id`` of each row.

    ``group`` is the smallest fingerprint reachable over links.
    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the
    row's own included; it is null if no document of the group has an id.  Null and
    empty texts share fingerprint 0.  Repeated rows belong to the same group.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, length).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    members = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    groups = members.groupBy("root").agg(F.min("least").alias("component_id"))
    members = members.join(groups, "root").select("fingerprint", F.col("root").alias("group"), "component_id").checkpoint()
    return marked.join(members, "fingerprint").select("doc_id", "text_key", "fingerprint", "group", "component_id")


def keep_one_of_each_group(docs: DataFrame, length: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest id, rows without one last."""
    groups = near_duplicate_groups(docs, length, max_bits)
    first = groups.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text"))).alias("kept")
    )
    kept = first.select("kept.kept_id", "kept.kept_text").checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_text"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
