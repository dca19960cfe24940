"""Pack tokenised documents into as few sequences of one length as best fit finds.

Pieces are placed by descending length, each into the open sequence with the least room that
still holds it.  Pieces of one length are alike, and so are sequences with the same room, so
the placing needs only the number of pieces of each length: at most one number for each length
up to the capacity, however large the corpus is.  A segment tree over the remaining capacities
finds the tightest open sequences; a whole run of them is filled at once.  The resulting plan
says where the n-th piece of a length goes, and pieces are joined with it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkit.llm.packing import word_ids
from eventkit.llm.words import slices, texts_of
from eventkit.session import fresh_dir

CAPACITY = 2048
END_ID = 0

_PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary, task int, place bigint"


class TightestRoom:
    """A segment tree that holds runs of open sequences by their remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node //= 2

    def push(self, room: int, first: int, size: int) -> None:
        """``size`` sequences from number ``first`` on have ``room`` tokens left."""
        if size and room:
            self.runs[room].append((first, size))
            self._count(room, 1)

    def pop(self, length: int) -> tuple[int, int, int] | None:
        """Take a run of the tightest sequences with room for ``length``: room, first, size."""
        node = length + self.leaves
        if not self.open[node]:
            while node > 1 and (node % 2 or not self.open[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, *self.runs[room].pop()


def best_fit_plan(sizes: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best fit decreasing for ``sizes[length]`` pieces of each length.

    Each row places consecutive pieces of one length: the length, the first and the last piece's
    number among those of its length, the first sequence's number, how many pieces each sequence
    takes, and the offset of the first of them.
    """
    rooms, rows, used = TightestRoom(capacity), [], 0
    for length in sorted(sizes, reverse=True):
        placed, count = 0, sizes[length]
        while placed < count:
            found = rooms.pop(length)
            if found is None:
                found = capacity, used, -(-(count - placed) // (capacity // length))
                used += found[2]
            room, first, size = found
            # the tightest sequence stays the tightest until no further piece fits
            each = min(room // length, count - placed)
            filled = min(size, (count - placed) // each)
            rows.append((length, placed, placed + filled * each - 1, first, each, capacity - room))
            placed += filled * each
            rooms.push(room - each * length, first, filled)
            rooms.push(room, first + filled, size - filled)
    return rows


def _cut(tokenizer: str, capacity: int, end_id: int):
    """Pieces of each document, numbered within the task among those of their length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, task = word_ids(tokenizer), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            texts = texts_of(batch.column("text"))
            for a, b in slices(texts):
                rows, doc = [], []
                for i, ids in enumerate(words.encode(texts[a:b]), a):
                    ids += end
                    total = len(ids) // 4
                    for piece, start in enumerate(range(0, total, capacity)):
                        length = min(capacity, total - start)
                        rows.append((piece, start, length, ids[4 * start : 4 * (start + length)], task, seen[length]))
                        doc.append(i)
                        seen[length] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *columns], names=[c.split()[0] for c in _PIECES.split(", ")])

    return run


def pack_best_fit(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document, where they lie in it, and their place in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document is its tokens
    and ``end_id``, so a null or empty text is the end id alone; only documents over ``capacity``
    are cut.  Repeated rows and rows without an id are packed like any others.  ``tokenizer``
    is the path of a tokenizer file that every executor can read.  Returns ``doc_id``, ``piece``
    (from 0), ``start``, ``length``, ``ids`` (little-endian 32-bit integers), ``sequence_id``
    and ``offset``.

    Pieces are written to the shared folder once, so their numbers stay as they are when an
    executor is lost.  The plan's size depends on the capacity alone.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(_cut(tokenizer, capacity, end_id), _PIECES).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("length").orderBy("task")
    starts = fresh_dir(spark, "piece-starts")
    sizes.select("length", "task", "size", (F.sum("size").over(earlier) - F.col("size")).alias("before")).write.parquet(starts)
    starts = spark.read.parquet(starts)
    totals = starts.groupBy("length").agg(F.sum("size").alias("size")).collect()  # one row for each length
    plan = spark.createDataFrame(best_fit_plan({r.length: r.size for r in totals}, capacity), "length int, first_place bigint, last_place bigint, first_sequence bigint, each bigint, first_offset bigint")
    numbered = pieces.join(starts.drop("size"), ["length", "task"]).withColumn("place", F.col("place") + F.col("before"))
    placed = numbered.join(F.broadcast(plan), "length").where("place between first_place and last_place").withColumn("place", F.col("place") - F.col("first_place"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids",
        F.expr("first_sequence + place div each").alias("sequence_id"), F.expr("first_offset + place % each * length").alias("offset"),
    )


def best_fit_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, their ids as checksums."""
    packed = pack_best_fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.withColumn("length", F.col("length").cast("bigint")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
