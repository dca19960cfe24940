"""Find benchmark items inside documents, also when a few words were changed.

Words are embedded by short random walks: at each step a walk writes the word it stands on,
and that word and the step decide whether it moves on.  Walks over sequences at a small edit
distance soon meet again, so their outputs differ in few places.  Several independent walks
start at every word of the items and of the documents, and each samples a few places of its
output; equal samples make a candidate, which an exact edit distance over the words then confirms.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.llm.words import hash_words, slices, window_hashes

MAX_EDITS = 0.2
"""Largest share of an item's words that may be inserted, deleted or replaced."""
RECALL = 0.999
"""Share of the items with ``MAX_EDITS`` of their words edited that the walks must find."""
FOUND_BY_ONE = 0.9
"""Share of such items that a single walk finds at least, whatever their size."""
WALKS = ceil(log(1 - RECALL) / log(1 - FOUND_BY_ONE) - 1e-9)
STEPS = 8
SAMPLED = 4
LEAST_WORDS = 3
"""Samples that met fewer words, because the walk stood still, are left out where another walk met more."""
SHORT = 16
"""Items of fewer words have few places to start from; they are found by a run of words that no edit can reach."""
ITEMS_PER_BLOCK = 20_000

_RANDOM = np.random.default_rng(7)
_TURNS = _RANDOM.integers(0, 1 << 63, (WALKS, STEPS), np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = [{0, *(1 + _RANDOM.choice(STEPS - 1, SAMPLED - 1, replace=False)).tolist()} for _ in range(WALKS)]
_STARTS = 1 << 14
"""Walks taken at once, so that their arrays stay in the processor's cache."""


def _walk(values: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a walk from every word: its sample, how many words that met, and how far the last of them is."""
    values = np.append(values, np.zeros(STEPS, np.uint64))
    keys = np.empty(len(values) - STEPS, np.uint64)
    met, last = np.ones(len(keys), np.uint8), np.zeros(len(keys), np.uint8)
    for a in range(0, len(keys), _STARTS):
        start = np.arange(a, min(a + _STARTS, len(keys)))
        at, before, key = start, start, np.zeros(len(start), np.uint64)
        for step in range(max(_PLACES[walk]) + 1):
            here = values[at]
            if step in _PLACES[walk]:
                key = key * np.uint64(0x9E3779B97F4A7C15) + here
                met[a : a + _STARTS] += at > before
                before = at
            at = at + (here * _TURNS[walk, step] >> np.uint64(63)).view(np.int64)
        keys[a : a + _STARTS], last[a : a + _STARTS] = key, before - start
    return keys, met, last


class _Places:
    """Where each key is found in the items."""

    def __init__(self, keys: np.ndarray, item: np.ndarray, shift: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.shift = keys[order], item[order].astype(np.int32), shift[order].astype(np.int32)
        self.seen = np.zeros(1 << max(16, (16 * len(keys)).bit_length()), bool)
        self.seen[self._short(keys)] = True

    def _short(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(65 - len(self.seen).bit_length())).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place among ``keys``, item and place in the item of all equal keys."""
        hit = np.flatnonzero(self.seen[self._short(keys)])
        low, high = (np.searchsorted(self.keys, keys[hit], side) for side in ("left", "right"))
        count = high - low
        entry = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(hit, count), self.item[entry], self.shift[entry]


class ItemIndex:
    """Sampled walks of benchmark items, and the items' words."""

    def __init__(self, items: list[tuple[int | None, bytes]], max_edits: float = MAX_EDITS):
        words = hash_words([text.lower() for _, text in items])
        sizes = words.counts
        self.ids = [i for i, _ in items]
        self.items = np.split(words.hash, words.first[1:-1]) if items else []
        self.edits = [int(max_edits * n) for n in sizes.tolist()]
        item, left = words.doc, words.left
        shift = sizes[item] - left
        # this many edits cut an item into one part more, and the longest part has at least its share of the other words
        edits = np.array(self.edits, np.int64)
        run = np.maximum(-(-(sizes - edits) // (edits + 1)), 1)[item]
        self.runs: dict[int, _Places] = {}
        for length in np.unique(run[sizes[item] < SHORT]).tolist():
            chosen = np.flatnonzero((sizes[item] < SHORT) & (run == length) & (left >= length))
            self.runs[length] = _Places(window_hashes(words.hash, length)[chosen], item[chosen], shift[chosen])
        self.walks: list[_Places] = []
        if (sizes >= SHORT).any():
            walks = [_walk(words.hash, k) for k in range(WALKS)]
            # a walk that leaves the item samples words of the next one
            met = np.array([np.where(last < left, met, 0) for _, met, last in walks])
            best = np.where(left >= STEPS, met.max(axis=0), LEAST_WORDS)  # each start that no walk leaves the item from keeps one
            kept = (met >= np.minimum(best, LEAST_WORDS)) & (sizes[item] >= SHORT)
            self.walks = [_Places(keys[k], item[k], shift[k]) for (keys, _, _), k in zip(walks, kept)]

    def candidates(self, values: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
        """Text, item and possible first word of it among ``values``; ``first`` has the first word of each text."""
        found = [places.find(window_hashes(values, length)) for length, places in self.runs.items()]
        found += [places.find(_walk(values, k)[0]) for k, places in enumerate(self.walks)]
        out: set[tuple[int, int, int]] = set()
        for at, item, shift in found:
            out.update(zip((np.searchsorted(first, at, side="right") - 1).tolist(), item.tolist(), (at - shift).tolist()))
        return sorted(out)


def edit_distance(item: np.ndarray, part: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into a stretch of ``part``, and where that stretch ends."""
    row, places = np.zeros(len(part) + 1, np.int64), np.arange(len(part) + 1)
    for i, word in enumerate(item, 1):
        new = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (part != word)))
        row = np.minimum.accumulate(new - places) + places
    return int(row.min()), int(row.argmin())


def find_items(texts: list[bytes], index: ItemIndex) -> list[tuple[int, int, int, int, int]]:
    """Text, item, edits, first word of the compared stretch and end, best match of each text and item."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    words = hash_words(texts)
    for d, item, begin in index.candidates(words.hash, words.first):
        if best.get((d, item), (1,))[0] == 0:
            continue
        target, slack = index.items[item], index.edits[item]
        low, high = int(words.first[d]), int(words.first[d + 1])
        start = max(begin - slack, low)
        part = words.hash[start : min(begin + len(target) + slack, high)]
        if len(part) < len(target) - slack:
            continue
        there = set(part.tolist())
        if sum(word not in there for word in target.tolist()) > slack:
            continue  # each word that is missing is an edit
        edits, end = edit_distance(target, part)
        if edits <= slack and edits < best.get((d, item), (edits + 1,))[0]:
            best[d, item] = (edits, start - low, start - low + end)
    return [(d, item, *found) for (d, item), found in best.items()]


def item_blocks(items: DataFrame, max_edits: float = MAX_EDITS, item_id: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """Indexes of all items, a bounded number at a time."""
    items = items.select(F.col(item_id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text")).where("text is not null").distinct()
    blocks = items.count() // ITEMS_PER_BLOCK + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex(sorted(((r.id, r.text.lower().encode()) for r in rows), key=lambda r: (r[0] is None, r)), max_edits)


def _lowered(column: pa.Array) -> list[bytes]:
    return [(x or "").lower().encode() for x in column.cast(pa.large_string()).to_pylist()]


def contaminated_documents(docs: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Documents that hold a benchmark item, with at most ``max_edits`` of its words edited.

    Returns ``doc_id``, ``item_id``, ``edits``, ``begin`` and ``stop``, the words of the document
    compared, one row for each pair.  Upper and lower case are equal.  Null and empty texts hold nothing
    and empty items are in no document; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = None
    for block in item_blocks(items, max_edits):
        index = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = _lowered(batch.column("text"))
                for a, b in slices(texts):
                    found = find_items(texts[a:b], index.value)
                    ids = batch.column("doc_id").take(pa.array([a + f[0] for f in found], pa.int64()))
                    columns = [pa.array([index.value.ids[f[1]] for f in found], pa.int64()), *(pa.array([f[k] for f in found], pa.int32()) for k in (2, 3, 4))]
                    yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "item_id", "edits", "begin", "stop"])

        part = docs.mapInArrow(run, "doc_id bigint, item_id bigint, edits int, begin int, stop int")
        out = part if out is None else out.union(part)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``docs`` without the rows whose ``text`` holds a benchmark item."""
    for block in item_blocks(items, max_edits):
        index = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = _lowered(batch.column("text"))
                found = {a + f[0] for a, b in slices(texts) for f in find_items(texts[a:b], index.value)}
                yield batch.take(pa.array([i for i in range(batch.num_rows) if i not in found], pa.int64()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return contaminated_documents(read("documents"), read("benchmark"))
