"""Align the tokens that two tokenizers make of the same text.

Tokens end at byte offsets.  For either tokenizer a dictionary leads from each offset to the
number of tokens that end there; the offsets found in both, in order, slice the two id lists
into groups that cover the same bytes.  Inside a group, tokens are linked where their bytes
overlap.  Each document is then scored by how often its links' id pairs occur in the corpus,
which shows tokens that the second tokenizer usually renders another way.

Neither tokenizer merges across a blank that follows a visible character, so texts are cut
there, and each different stretch of a task's texts is tokenised and aligned once.  Texts are
kept as blocks: numbers of stretches, and what is known of each stretch.  Counting and scoring
read the blocks, so no text is tokenised twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventkit.llm.words import slices, texts_of
from eventkit.session import checkpoint_root

PAIRS_AT_ONCE = 8_000_000
"""Id pairs whose corpus counts are sent to the tasks at once (16 bytes each)."""
KNOWN_STRETCHES = 500_000
NEW_STRETCHES = 50_000
BLOCK_BYTES = 4 << 20
"""Text kept in one block; a longer single text is a block of its own."""
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level tokenizers split a text before merging."""

_SPACE_AT_END = re.compile(r"[^\S ](?: |\Z)")

_SIZES = ["n_a", "n_b", "n_groups", "n_links"]
_ROWS = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in _SIZES) + ", n_best bigint, count_sum bigint, groups string"
_BLOCKS = "doc_id array<bigint>, counts binary, numbers binary, sizes binary, links binary, groups binary, scores binary"


def group_slices(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of either list lie before the end of each group, in order."""
    a_at, b_at = dict(zip(a_ends, range(1, len(a_ends) + 1))), dict(zip(b_ends, range(1, len(b_ends) + 1)))
    common = sorted(a_at.keys() & b_at.keys())
    return [a_at[end] for end in common], [b_at[end] for end in common]


def stretches(text: str) -> list[str]:
    """A blank and ``text``, cut before each blank that follows a visible character."""
    words = text.split(" ")
    if "" not in words and not _SPACE_AT_END.search(text):
        return words
    out, open_ = [], []
    for word in words:
        open_.append(word)
        if word and not word[-1].isspace():
            out.append(" ".join(open_))
            open_ = []
    return out + [" ".join(open_)] if open_ else out


class TokenPair:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        vocabulary, self.pieces = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        # byte-level vocabularies write visible Latin-1 characters as they are, the other bytes from U+0100 on
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(c): c for c in visible} | {chr(0x100 + i): c for i, c in enumerate(sorted(set(range(256)) - set(visible)))}
        added = vocabulary.get_added_tokens_decoder()
        a_bytes = [b"" if i in added else bytes(map(byte_of.__getitem__, vocabulary.id_to_token(i))) for i in range(vocabulary.get_vocab_size())]
        # ids rise in the order of merging, so they serve as ranks; this encoder takes long texts without setting up each word
        self.byte_level = tiktoken.Encoding(byte_path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks={t: i for i, t in enumerate(a_bytes) if t}, special_tokens={})
        piece = self.pieces.id_to_piece
        self.b_bytes = [bytes([int(piece(i)[3:-1], 16)]) if self.pieces.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(len(self.pieces))]
        self.a_sizes, self.b_sizes = np.array([*map(len, a_bytes)]), np.array([*map(len, self.b_bytes)])
        self.blank = self.pieces.piece_to_id("▁")

    def encode(self, some: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers for stretches laid end to end, and the second's ids in each stretch."""
        a, begin = [], 0
        for i, stretch in enumerate([*some, ""]):
            if not stretch or stretch[-1].isspace():  # it would run into the blank of the next one
                if i > begin:
                    a += self.byte_level.encode_ordinary(" " + " ".join(some[begin:i]))
                if i < len(some):
                    a += self.byte_level.encode_ordinary(" " + stretch)
                begin = i + 1
        pieces = [ids or [self.blank] for ids in self.pieces.encode(some, num_threads=1)]
        return np.array(a, np.int64), np.fromiter(chain.from_iterable(pieces), np.int64), np.array([*map(len, pieces)])


@cache
def token_pair(byte_path: str, piece_path: str) -> TokenPair:
    """The tokenizers of this process, kept from task to task."""
    return TokenPair(byte_path, piece_path)


class Alignments(dict):
    """Numbers the stretches met so far; arrays hold what is known of each.

    A stretch is written without its leading blank.  ``sizes`` has one row for each:
    tokens of the first and of the second tokenizer, groups and links, or -1 where the second
    one changes the text.  ``links[first[i] : first[i + 1]]`` are its id pairs.
    """

    def __init__(self, tokens: TokenPair):
        self.tokens = tokens
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.sizes, self.links, self.first, self.groups = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64), []

    def learn(self, new: list[str]) -> None:
        """Tokenise and align stretches not met before."""
        a, b, b_counts = self.tokens.encode(new)
        length = np.array([len(s.encode()) + 1 for s in new])
        a_ends, b_ends = np.cumsum(self.tokens.a_sizes[a]), np.cumsum(self.tokens.b_sizes[b])
        same = self._unchanged(new, b, b_ends[np.cumsum(b_counts) - 1], np.cumsum(length))
        if not same.all():  # stretches that the second tokenizer changes are left out, and their bytes with them
            a, b = a[same[np.searchsorted(np.cumsum(length), a_ends)]], b[np.repeat(same, b_counts)]
            length = np.where(same, length, 0)
            a_ends, b_ends = np.cumsum(self.tokens.a_sizes[a]), np.cumsum(self.tokens.b_sizes[b])
        ends = np.cumsum(length)
        a_cuts, b_cuts = group_slices(a_ends.tolist(), b_ends.tolist())
        # two tokens share the bytes up to the next end of either, so each end stands for one link
        both = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        either = both[np.diff(both, prepend=0) > 0]
        links = a[np.searchsorted(a_ends, either)] << 32 | b[np.searchsorted(b_ends, either)]
        group_ends = a_ends[np.array(a_cuts, np.int64) - 1]
        lasts = [np.searchsorted(some, ends, "right") for some in (a_ends, b_ends, group_ends, either)]
        sizes = np.stack([np.diff(last, prepend=0) for last in lasts], axis=1)
        sizes[~same] = -1
        a_names, b_names = [*map(str, a.tolist())], [*map(str, b.tolist())]
        groups = [
            f"{a_names[i]}|{b_names[j]}" if k - i == m - j == 1 else f"{','.join(a_names[i:k])}|{','.join(b_names[j:m])}"
            for i, k, j, m in zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)
        ]
        cuts = lasts[2].tolist()
        self.groups += [";".join(groups[i:j]) for i, j in zip([0, *cuts], cuts)]
        self.update(zip(new, range(len(self), len(self) + len(new))))
        self.sizes = np.concatenate([self.sizes, sizes])
        self.first = np.append(self.first, len(self.links) + lasts[3])
        self.links = np.append(self.links, links)

    def _unchanged(self, new: list[str], b: np.ndarray, found_ends: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether the second tokenizer's bytes are those of each stretch."""
        text, found = (" " + " ".join(new)).encode(), b"".join(map(self.tokens.b_bytes.__getitem__, b.tolist()))
        if text == found and np.array_equal(ends, found_ends):
            return np.ones(len(new), bool)
        at, found_at = [0, *ends.tolist()], [0, *found_ends.tolist()]
        return np.array([text[i:j] == found[k:m] for i, j, k, m in zip(at, at[1:], found_at, found_at[1:])])

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the stretches of all texts, and how many each text has."""
        parts = [stretches(t) if t else [] for t in texts]
        new = [s for s in set(chain.from_iterable(parts)) if s not in self]
        for i in range(0, len(new), NEW_STRETCHES):
            self.learn(new[i : i + NEW_STRETCHES])
        counts = np.array([*map(len, parts)], np.int64)
        return np.fromiter(map(self.__getitem__, chain.from_iterable(parts)), np.int64, counts.sum()), counts


def _per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros_like(values[:1], shape=(1, *values.shape[1:])), np.cumsum(values, axis=0)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def _pack(values: np.ndarray | bytes) -> bytes:
    data = values if isinstance(values, bytes) else values.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(packed: pa.Scalar, dtype: str = "int64") -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), "zstd"), dtype)


def _blocks(byte_path: str, piece_path: str):
    """Tokenise and align all texts; those that a tokenizer changes are kept without stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Alignments(token_pair(byte_path, piece_path))
        for batch in batches:
            texts = texts_of(batch.column("text"))
            for i, j in slices(texts, BLOCK_BYTES):
                if len(known) > KNOWN_STRETCHES:
                    known.forget()
                numbers, counts = known.number([t.decode() for t in texts[i:j]])
                valid = _per_text((known.sizes[numbers, 0] < 0).astype(np.int64), counts) == 0
                numbers, counts = numbers[np.repeat(valid, counts)], counts * valid
                used = np.flatnonzero(np.bincount(numbers, minlength=len(known)))
                place = np.zeros(len(known), np.int32)
                place[used] = np.arange(len(used))
                sizes = known.sizes[used]
                n_links = sizes[:, 3]
                links = known.links[np.repeat(known.first[used] - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())]
                groups = "\n".join(map(known.groups.__getitem__, used.tolist())).encode()
                packed = [_pack(v) for v in (counts, place[numbers], sizes, links, groups, np.zeros((len(used), 2), np.int64))]
                ids = pa.array([batch.column("doc_id").slice(i, j - i).to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([v]) for v in packed)], names=_names(_BLOCKS))

    return run


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for numbers, sizes, links in zip(*map(batch.column, ["numbers", "sizes", "links"])):
            n_links = _unpack(sizes).reshape(-1, 4)[:, 3]
            times = np.repeat(np.bincount(_unpack(numbers, "int32"), minlength=len(n_links)), n_links)
            pairs, at = np.unique(_unpack(links), return_inverse=True)
            n = np.zeros(len(pairs), np.int64)
            np.add.at(n, at, times)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])


def _score(pairs, last: bool):
    """Add the scores of links among ``pairs`` to each stretch; the last call writes a row for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = pairs.value
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1)
                column = lambda name: block.column(name)[0]
                links, sizes = _unpack(column("links")), _unpack(column("sizes")).reshape(-1, 4)
                at = np.minimum(np.searchsorted(keys, links), max(len(keys) - 1, 0))
                found = np.where((keys[at] == links)[:, None], values[at], 0) if len(keys) else np.zeros((len(links), 2), np.int64)
                scores = _unpack(column("scores")).reshape(-1, 2) + _per_text(found, sizes[:, 3])
                if not last:
                    yield pa.RecordBatch.from_arrays([*block.columns[:-1], pa.array([_pack(scores)])], names=_names(_BLOCKS))
                    continue
                numbers, counts = _unpack(column("numbers"), "int32"), _unpack(column("counts"))
                totals = [_per_text(of_stretch[numbers], counts) for of_stretch in (*sizes.T, *scores.T)]
                stretch_groups, ends = _unpack(column("groups"), "uint8").tobytes().decode().split("\n"), np.cumsum(counts).tolist()
                numbers = numbers.tolist()
                groups = [";".join(map(stretch_groups.__getitem__, numbers[i:j])) for i, j in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([column("doc_id").values, *map(pa.array, totals), pa.array(groups, pa.string())], names=_names(_ROWS))

    return run


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Token groups of each text under two tokenizers, and how usual its links are.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The tokenizers are a
    byte-level file and a sentence-piece model that every executor can read; the text is read
    with one blank before it.  Returns for each row ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose id pair is the corpus-wide most frequent
    of its second id, ties included), ``count_sum`` (corpus counts of its links, summed) and
    ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that a
    tokenizer changes, have no tokens: zeros and an empty string.  Repeated rows count each.

    Counts of id pairs grow with the two vocabularies, not with the corpus.  They reach the tasks
    in parts of at most ``pairs_at_once``; each part beyond the first reads the blocks once more.
    The blocks are written to the checkpoint folder.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = rows.mapInArrow(_blocks(byte_tokenizer, piece_tokenizer), _BLOCKS).checkpoint()
    counts = blocks.select("numbers", "sizes", "links").mapInArrow(_count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    counts = counts.withColumn("second", second).checkpoint()
    parts = max(1, -(-counts.count() // pairs_at_once))
    best = counts.groupBy("second").agg(F.max("n").alias("most"))
    counts = counts.join(best, "second").select("pair", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"), F.pmod(F.xxhash64("pair"), F.lit(parts)).alias("part"))
    for part in range(parts):
        table = counts.where(F.col("part") == part).toArrow().sort_by("pair")
        pairs = spark.sparkContext.broadcast((table["pair"].to_numpy(), np.stack([table["best"].to_numpy(), table["n"].to_numpy()], axis=1)))
        if part < parts - 1:
            blocks = blocks.mapInArrow(_score(pairs, False), _BLOCKS).checkpoint()
    return blocks.mapInArrow(_score(pairs, True), _ROWS)


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of every document, its groups as a checksum."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("*", digest.alias("groups_sha256")).drop("groups")
