"""Token counts of whole texts, split into segments by a deterministic transducer.

The split pattern of a byte-level tokenizer is compiled into a table: a state and a
character class give the next state and say where a segment ends.  Texts are laid end
to end and cut into short chunks.  Every chunk is run from every state at once; the
resulting maps from entry to exit state compose by a parallel prefix scan, which gives
each chunk its true entry state however long a text is.  The transducer only splits the
text: merges follow their rank in the whole segment and not the order of its characters, so
the tokenizers library counts the tokens of each different segment, which is then remembered.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventkit.llm.words import slices, texts_of

TOKEN_LIMIT = 512
CHUNK = 64
CACHED_SEGMENTS = 400_000

CLASSES = ("space", "blank", "apostrophe", "s", "r", "v", "l", "e", "letter", "number", "symbol", "end")
STATES = ("closed", "one space", "spaces", "one blank", "blanks", "letters", "numbers", "symbols", "apostrophe", "r", "v", "l")
CUT, CUT_BEFORE = 16, 32
"""Flags beside the next state: a segment starts at this character, or at the one before it."""
_BREAK = "\ud800"


def compile_transducer() -> np.ndarray:
    """``table[state, class]``: the next state and its flags."""
    letters = {"s", "r", "v", "l", "e", "letter"}
    opened = {"space": "one space", "blank": "one blank", "apostrophe": "apostrophe", "number": "numbers", "symbol": "symbols", "end": "closed"}
    joined = {"number": "numbers", "symbol": "symbols", "apostrophe": "symbols"}

    def step(state: str, char: str) -> tuple[str, int]:
        start = opened.get(char, "letters"), CUT
        if char == "end":
            return "closed", CUT | (CUT_BEFORE if state in ("r", "v", "l") else 0)
        if state == "closed":
            return start
        if state in ("one space", "spaces", "one blank", "blanks"):
            if char in ("space", "blank"):
                return ("spaces" if char == "space" else "blanks"), 0
            run = CUT_BEFORE if state in ("spaces", "blanks") else 0  # the last of several is split off
            if state in ("one space", "spaces"):
                return joined.get(char, "letters"), run
            return start[0], CUT | run
        if state in ("r", "v", "l"):
            if char == ("l" if state == "l" else "e"):
                return "closed", 0
            return ("letters", CUT_BEFORE) if char in letters else (start[0], CUT | CUT_BEFORE)
        if state == "apostrophe":
            if char in ("s", "r", "v", "l"):
                return ("closed" if char == "s" else char), 0
            return ("symbols", 0) if char in ("symbol", "apostrophe") else start
        same = {"letters": letters, "numbers": {"number"}, "symbols": {"symbol", "apostrophe"}}[state]
        return (state, 0) if char in same else start

    table = np.zeros((len(STATES), len(CLASSES)), np.uint8)
    for i, state in enumerate(STATES):
        for j, char in enumerate(CLASSES):
            following, flags = step(state, char)
            table[i, j] = STATES.index(following) | flags
    return table


def character_classes() -> np.ndarray:
    """Class of every code point; the break character is ``end``."""
    kinds = {"L": CLASSES.index("letter"), "N": CLASSES.index("number")}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], CLASSES.index("symbol")) for c in range(sys.maxunicode + 1)], np.uint8)
    blanks = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    out[blanks] = CLASSES.index("blank")
    for char, name in {" ": "space", "'": "apostrophe", "s": "s", "t": "s", "m": "s", "d": "s", "r": "r", "v": "v", "l": "l", "e": "e", _BREAK: "end"}.items():
        out[ord(char)] = CLASSES.index(name)
    return out


def segment_starts(classes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """True where a segment starts, for characters given by their classes."""
    n, states, width = len(classes), len(STATES), len(CLASSES)
    chunks = np.full(-(-n // CHUNK) * CHUNK, CLASSES.index("end"), np.uint8)
    chunks[:n] = classes
    columns = np.ascontiguousarray(chunks.reshape(-1, CHUNK).T).astype(np.intp)
    flat = table.ravel()
    following = (flat & 15).astype(np.intp) * width
    maps = np.repeat(np.arange(states)[:, None] * width, columns.shape[1], axis=1)
    for column in columns:
        maps = following[maps + column]
    maps = maps.T // width  # maps[chunk, entry state] is the exit state
    shift = 1
    while shift < len(maps):
        maps[shift:] = np.take_along_axis(maps[shift:], maps[:-shift], axis=1)
        shift *= 2
    state = np.append(0, maps[:-1, 0]) * width
    flags = np.empty(columns.shape, np.uint8)
    for k, column in enumerate(columns):
        at = state + column
        flags[k], state = flat[at], following[at]
    flags = flags.T.ravel()[:n]
    starts = (flags & CUT) > 0
    starts[:-1] |= (flags[1:] & CUT_BEFORE) > 0
    return starts


class SegmentTokens(dict):
    """Number of tokens that the vocabulary merges a segment into."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        self.table, self.classes = compile_transducer(), character_classes()

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; an added token inside a text is one token."""
        parts = [self.special.split(t) for t in texts]
        joined = _BREAK.join([p for some in parts for p in some] + [""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.flatnonzero(segment_starts(self.classes[points], self.table))
        is_end = points[at] == ord(_BREAK)
        segments = np.insert(points, at[1:], ord(_BREAK)).tobytes().decode("utf-32-le", "surrogatepass") if len(at) else ""
        segments = [s for s in segments.split(_BREAK) if s]
        new = {s for s in segments if s not in self}
        if len(self) + len(new) > CACHED_SEGMENTS:
            self.clear()
            new = set(segments)
        new = list(new)
        for a in range(0, len(new), 10_000):
            some = new[a : a + 10_000]
            self.update(zip(some, map(len, self.tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        tokens = np.fromiter(map(self.__getitem__, segments), np.int64, len(segments))
        ends = np.cumsum(~is_end)[is_end]
        sums = np.diff(np.append(0, np.append(0, np.cumsum(tokens))[ends]))
        sizes = np.array([len(p) for p in parts])
        return np.add.reduceat(sums, np.cumsum(sizes) - sizes) + sizes - 1 if len(texts) else sums


def _count(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        counter = SegmentTokens(tokenizer)
        for batch in batches:
            texts = texts_of(batch.column("text"))
            counts = [counter.count([t.decode() for t in texts[a:b]]) for a, b in slices(texts)]
            columns = [pa.array(list(map(len, texts)), pa.int64()), pa.array(np.concatenate(counts) if counts else [], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each row.

    Null and empty texts have no tokens; repeated rows are counted each.  ``tokenizer``
    is the path of a byte-level tokenizer file that every executor can read.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = rows.mapInArrow(_count(tokenizer), "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
