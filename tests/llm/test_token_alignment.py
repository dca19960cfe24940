from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from eventkit.llm.token_alignment import align_tokens, group_slices, stretches

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_text_tokens(text):
    """Ids and byte ranges of both tokenizers over a whole text, or None where one changes it."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letter_of = {}
    for c in [*range(0x80), *range(0x80, 0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x10000, 64), *range(0x10000, 0x110000, 4096)]:
        written = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))
        letter_of.update(zip("".join(w for w, _ in written), chr(c).encode()))
    both = []
    for ids, piece in [
        (a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letter_of[c] for c in a.id_to_token(i))),
        (b.encode(text), lambda i: bytes.fromhex(b.id_to_piece(i)[3:5]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
    ]:
        at, tokens, joined = 0, [], b""
        for i in ids:
            tokens.append((i, at, at + len(piece(i))))
            at, joined = tokens[-1][2], joined + piece(i)
        if joined != (" " + text).encode():
            return None
        both.append(tokens)
    return both


def brute_force(texts):
    rows, links = [], []
    for text in texts:
        both = whole_text_tokens(text) if text else None
        if both is None:
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        a, b = both
        common, groups, start = sorted({t[2] for t in a} & {t[2] for t in b}), [], 0
        for end in common:
            groups.append("|".join(",".join(str(t[0]) for t in side if start < t[2] <= end) for side in both))
            start = end
        links.append([(i, j) for i, s, e in a for j, u, v in b if s < v and u < e])
        rows.append((len(a), len(b), len(groups), ";".join(groups)))
    counts = Counter(pair for some in links for pair in some)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*row[:3], len(some), sum(counts[p] == most[p[1]] for p in some), sum(counts[p] for p in some), row[3]) for row, some in zip(rows, links)]


TEXTS = [
    "The cat sat on the mat, didn't it?", "The cat sat on the mat, didn't it?", None, "", " ", "  ", "a  b \n c", "ends with a blank ",
    "\n\n  indented\r\n\tline", "été ﬁn １２ 日本語のテキスト 😀 ", "▁changed by a tokenizer", "<|endoftext|> <s> <0x0A>", "x" * 5000 + " y", "é 　 wide   hard blank",
]


def same_as_brute_force(make_docs, texts, **options):
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(make_docs(texts), *PATHS, **options).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_alignment_is_that_of_whole_texts(make_docs):
    random.seed(3)
    alphabet = ["the", " ", " ", "  ", "\n", "'s", "été", "日本", "1", "42", "-", "ing", "un", "\t", ".", "😀"]
    same_as_brute_force(make_docs, TEXTS + ["".join(random.choices(alphabet, k=40)) for _ in range(60)])


def test_counts_that_reach_the_tasks_in_parts_give_the_same_scores(make_docs):
    same_as_brute_force(make_docs, TEXTS, pairs_at_once=40)


@pytest.mark.parametrize("options", [{}, {"pairs_at_once": 40}])
def test_every_text_is_read_once(spark, make_docs, options):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = make_docs(TEXTS)
    assert align_tokens(docs.mapInArrow(counted, docs.schema), *PATHS, **options).count() == len(TEXTS)
    assert read.value == len(TEXTS)


def test_empty_table(make_docs):
    assert align_tokens(make_docs(["x"]).where("false"), *PATHS).count() == 0


def test_groups_end_where_both_tokenizers_do():
    assert group_slices([2, 3, 7], [1, 3, 5, 7]) == ([2, 3], [2, 4])


@pytest.mark.parametrize("text", ["a b", "a  b", " a ", "a\n b", "\n", "  "])
def test_stretches_keep_every_character(text):
    assert " " + " ".join(stretches(text)) == " " + text
