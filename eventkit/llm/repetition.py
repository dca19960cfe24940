"""Quality rules on whole texts: length, and repetition found with a suffix array.

All word suffixes of a text are sorted; the common prefix of neighbours gives, for
each suffix, the longest sequence that starts there and occurs again in the text.
These are the intervals of equal prefixes that a suffix array forms, and the union
of their spans is the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventkit.llm.words import Words, hash_words, slices, texts_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
"""Largest share of words in 3-word sequences that occur twice."""
MIN_REPEAT = 10
"""Shortest repeated sequence, in words, that the suffix-array rule counts."""
MAX_COVERED = 0.4
"""Largest share of words in such sequences."""
MAX_LONGEST = 0.3
"""Largest length of one repeated sequence as a share of the text."""
SYMBOLS = b"#*$%&|<>"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, how many words from there on occur again elsewhere in the same text."""
    n = len(words.hash)
    doc, left = words.doc, words.left
    _, rank = np.unique(words.hash, return_inverse=True)
    key = doc * n + rank
    levels: list[np.ndarray] = []
    active, base, length = np.arange(n), np.zeros(n, np.int64), 1
    while len(active):
        # a suffix's rank is the number of smaller ones, so only equal ones are sorted again
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        group = np.flatnonzero(new)
        old = base[active][order]
        first = np.ones(len(order), bool)
        first[1:] = old[1:] != old[:-1]
        offset = group[np.cumsum(new) - 1] - np.flatnonzero(first)[np.cumsum(first) - 1]
        base = base.copy()
        base[active[order]] = old + offset
        levels.append(base)
        sizes = np.diff(np.append(group, len(order)))
        active = active[order][np.repeat(sizes > 1, sizes)]
        after = np.where(left[active] > length, base[np.minimum(active + length, n - 1)] + 1, 0)
        key, length = base[active] * (n + 1) + after, 2 * length
    suffixes = np.empty(n, np.int64)
    suffixes[base] = np.arange(n)
    one, two = suffixes[:-1], suffixes[1:]
    same = np.flatnonzero(levels[0][one] == levels[0][two]) if n else one
    one, two = one[same], two[same]
    common, limit = np.zeros(len(one), np.int64), np.minimum(left[one], left[two])
    for k in range(len(levels) - 1, -1, -1):
        inside = common < limit
        a, b = np.where(inside, one + common, 0), np.where(inside, two + common, 0)
        common += (inside & (levels[k][a] == levels[k][b])).astype(np.int64) << k
    out = np.zeros(n, np.int64)
    np.maximum.at(out, one, common)
    np.maximum.at(out, two, common)
    return out


def _covered(words: Words, repeats: np.ndarray, least: int) -> np.ndarray:
    """Words of each text inside repeated sequences of at least ``least`` words."""
    at = np.flatnonzero(repeats >= least)
    change = np.bincount(at, minlength=len(repeats) + 1) - np.bincount(at + repeats[at], minlength=len(repeats) + 1)
    inside = np.append(0, np.cumsum(np.cumsum(change[: len(repeats)]) > 0))
    return np.diff(inside[words.first])


def _measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = hash_words(texts)
    raw = np.frombuffer(words.data, np.uint8)
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    in_text = lambda mask: np.diff(np.append(0, np.cumsum(mask))[ends])
    spaces = np.isin(raw, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
    repeats = longest_repeats(words)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.doc, repeats)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    return dict(
        zip(
            _COUNTS,
            (
                words.counts,
                in_text(~spaces & ((raw & 0xC0) != 0x80)),
                in_text(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8))),
                np.array([len(x) - len(set(x)) for x in lines]),
                _covered(words, repeats, 3),
                _covered(words, repeats, MIN_REPEAT),
                longest,
            ),
        )
    )


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = texts_of(batch.column("text"))
        parts = [_measure(texts[a:b]) for a, b in slices(texts)]
        counts = [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.int64()) for c in _COUNTS]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.StructArray.from_arrays(counts, names=list(_COUNTS))], names=["row", "counts"])


def with_quality_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` and a struct ``rule_counts`` of the figures that the rules use.

    Null and empty texts have zero of everything.  Repeated rows are judged alike.
    An input column called ``rule_counts`` is replaced.
    """
    rows = docs.drop("rule_counts").select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    counts = StructType([StructField(c, LongType()) for c in _COUNTS])
    schema = StructType([rows.schema["row"], StructField("counts", counts)])
    return rows.mapInArrow(_add_counts, schema).select("row.*", F.col("counts").alias("rule_counts"))


def base_failed(counts: str = "rule_counts"):
    """Too few words, or too many in repeated 3-word sequences."""
    c = lambda name: F.col(f"{counts}.{name}")
    return (c("n_words") < MIN_WORDS) | (100 * c("n_repeat_words") > MAX_REPEATED_PERCENT * c("n_words"))


def passes_rules(counts: str = "rule_counts"):
    """True for texts that pass the base rules and repeat little of themselves."""
    c = lambda name: F.col(f"{counts}.{name}")
    long_repeat = (c("longest_repeat") >= MIN_REPEAT) & (c("longest_repeat") > MAX_LONGEST * c("n_words"))
    return ~base_failed(counts) & (c("n_covered_words") <= MAX_COVERED * c("n_words")) & ~long_repeat


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text passes the rules, with their own columns."""
    return with_quality_counts(docs).where(passes_rules()).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule figures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = with_quality_counts(docs)
    return counted.select(
        "doc_id",
        *[f"rule_counts.{c}" for c in _COUNTS[:5]],
        base_failed().alias("base_failed"),
        passes_rules().alias("kept"),
        "rule_counts.n_covered_words",
        "rule_counts.longest_repeat",
    )
