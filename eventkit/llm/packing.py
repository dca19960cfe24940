"""Pack tokenised documents into sequences of one length with little padding.

A sequence of 4096 tokens is the capacity.  Pieces longer than an (n+1)-th and at
most an n-th of it form class n, and each sequence of that class takes exactly n
pieces, wherever they come from.  A document that would leave a noticeable gap is
cut: its head gets the length of the next exact fraction, its tail a smaller class.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from eventkit.llm.words import slices, texts_of
from eventkit.session import checkpoint_root

CAPACITY = 4096
END_ID = 2
MAX_GAP = 1 / 32
"""Share of a sequence that the pieces of a class may leave empty before documents are cut."""
CACHED_WORDS = 1_000_000
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
"""Lower-case Latin letters only: nothing for the tokenizer to normalise or split."""
_MARKS = string.punctuation.encode()
BUCKET_ROWS = 100_000

_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, row_key bigint"


class WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes.

    Only for byte-level tokenizers that ignore case, drop white space and join neither across
    it nor letters with marks, so the ids of a text are those of its words in a row, and
    those of a word with marks at its end are the ids of the word and of the marks.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def _learn(self, tokenizer: Tokenizer, words: list[str]) -> None:
        for a in range(0, len(words), 20_000):
            some = words[a : a + 20_000]
            found = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(some) + 1)) * 4
            data, ends = np.array(found.ids, "<u4").tobytes(), ends.tolist()
            self.update(zip(map(str.encode, some), [data[i:j] for i, j in zip(ends, ends[1:])]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text."""
        # fewer different words; texts that may hold a special token keep their case
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        new, marked = set(), []
        for word in {w for words in split for w in words}:
            if word not in self:
                size = len(word.rstrip(_MARKS))
                if size == len(word) or not word[size - 1 : size].isalnum() or b"<|" in word:
                    new.add(word)
                else:
                    new.update((word[:size], word[size:]))
                    marked.append((word, size))
        new = [w for w in new if w not in self]
        room = max(0, CACHED_WORDS - len(self))
        words = [w.decode() for w in new]
        self._learn(self.plain, [w for w in words if PLAIN_WORD.fullmatch(w)])
        self._learn(self.tokenizer, [w for w in words if not PLAIN_WORD.fullmatch(w)])
        for word, size in marked:
            self[word] = self[word[:size]] + self[word[size:]]
            new.append(word)
        out = [b"".join(map(self.__getitem__, words)) for words in split]
        for word in new[room:]:
            del self[word]
        return out


@cache
def word_ids(path: str) -> WordIds:
    """The words known to this process, kept from task to task."""
    return WordIds(path)


def pieces_of(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces that a document of ``length`` tokens is cut into."""
    out = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        count = capacity // rest
        if capacity - count * rest <= MAX_GAP * capacity:
            out.append(rest)
            break
        out.append(capacity // (count + 1))
        rest -= out[-1]
    return out


def _cut(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            texts, ids, keys = texts_of(batch.column("text")), batch.column("doc_id"), batch.column("row_key")
            for a, b in slices(texts):
                rows, doc = [], []
                for i, tokens in enumerate(words.encode(texts[a:b]), a):
                    tokens += end
                    total, start = len(tokens) // 4, 0
                    for length in pieces_of(total, capacity):
                        rows.append((start, length, zlib.crc32(tokens[4 * start : 4 * (start + length)]), total))
                        doc.append(i)
                        start += length
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(doc)), *columns, keys.take(pa.array(doc))], names=[c.split()[0] for c in _PIECES.split(", ")])

    return run


def _fill(capacity: int):
    """Sequences for the few pieces that are left over in each class, longest first where they fit."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("row_key", "ascending"), ("start", "ascending"), ("place", "ascending")])
        free, chosen = np.zeros(0, np.int64), []
        for length in table.column("length").to_pylist():
            fits = np.flatnonzero(free >= length)
            if not len(fits):
                free, fits = np.append(free, capacity), [len(free)]
            chosen.append(int(fits[0]))
            free[fits[0]] -= length
        return table.set_column(table.schema.get_field_index("sequence_id"), "sequence_id", pa.array(chosen, pa.int64()))

    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document: where it lies in it and in its sequence.

    ``docs`` has ``doc_id`` and ``text``; a null or empty text is the end id alone.
    Repeated rows and rows without an id are packed like any others.  ``tokenizer`` is
    the path of a tokenizer file that every executor can read.  Returns ``doc_id``,
    ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("row_key"))
    pieces = rows.mapInArrow(_cut(tokenizer, capacity, end_id), _PIECES).checkpoint()
    buckets = pieces.count() // BUCKET_ROWS + int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("count", F.floor(capacity / F.col("length"))).withColumn("bucket", F.pmod(F.xxhash64("row_key", "start"), F.lit(buckets)))

    # numbers within a class: those within a bucket, after all earlier buckets of the class
    sizes = pieces.groupBy("count", "bucket").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("count").orderBy("bucket")
    sizes = sizes.select("count", "bucket", (F.sum("size").over(earlier) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy("count")).alias("total"))
    inside = Window.partitionBy("count", "bucket").orderBy("row_key", "start")
    numbered = pieces.withColumn("place", F.row_number().over(inside) - 1).join(sizes, ["count", "bucket"]).withColumn("place", F.col("place") + F.col("before"))
    numbered = numbered.withColumn("full", F.col("place") < F.col("total") - F.col("total") % F.col("count"))
    numbered = numbered.withColumn("sequence_id", F.shiftleft("count", 40) + F.floor(F.col("place") / F.col("count"))).checkpoint()
    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "row_key", "place", "sequence_id"]
    left = numbered.where(~F.col("full"))
    placed = numbered.where("full").select(kept).union(left.groupBy("full").applyInArrow(_fill(capacity), left.schema).select(kept))
    before = Window.partitionBy("sequence_id").orderBy("row_key", "start", "place")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", (F.sum("length").over(before) - F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
