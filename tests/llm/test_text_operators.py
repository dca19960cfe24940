"""Text operators against plain versions on small rows: nulls, empty texts, ties, repeated rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventkit.llm import decontamination, html_text, kd_shards, packing, personal_data, repeated_passages, repeated_windows, repetition, simhash, token_counts


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(words))


PASSAGE = _text(0, 70)
TEXTS = [None, "", " \n\t ", "one", _text(1, 90), f"{_text(2, 30)}\n{PASSAGE} {_text(3, 40)}", f"{_text(4, 12)} {PASSAGE}",
         f"{PASSAGE} {_text(5, 300)}", _text(6, 50), _text(6, 50), "a b " * 3000, "é" * 5000]


def _repeats(texts, size):
    """Words of each text inside sequences of ``size`` words that start anywhere else too."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        inside = [False] * len(w)
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i : i + size])] > 1:
                inside[i : i + size] = [True] * size
        out.append((w, inside))
    return out


def test_repeated_windows_are_removed(make_docs):
    got = {r.doc_id: r for r in repeated_windows.remove_repeated_windows(make_docs(TEXTS)).collect()}
    for i, (words, inside) in enumerate(_repeats(TEXTS, 35)):
        kept = b" ".join(w for w, gone in zip(words, inside) if not gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), sum(inside), kept)


def test_a_very_common_passage_is_removed_whole(make_docs):
    common = PASSAGE.split()
    texts = [f"{_text(100 + i, 40)} {' '.join(common[i % 3 : 70 - i % 5])} {_text(300 + i, 20 + i)}" for i in range(60)]
    texts += [" ".join(common[:34]), " ".join(common[20:55]), texts[0], _text(500, 80)]
    docs = make_docs(texts)
    assert len(repeated_windows.frequent_grams(docs, len(texts))) > 50
    got = {r.doc_id: (r.n_words, r.n_removed) for r in repeated_windows.remove_repeated_windows(docs).collect()}
    assert got == {i: (len(words), sum(inside)) for i, (words, inside) in enumerate(_repeats(texts, 35))}
    assert repeated_windows.repeated_spans(docs).count() < 8 * len(texts)


def test_touching_spans_are_joined():
    doc, text, start, end = np.array([(1, 5, 0, 4), (1, 5, 4, 6), (1, 5, 7, 9), (1, 6, 2, 3), (0, 6, 2, 9), (0, 6, 3, 4), (0, 6, 8, 10)]).T
    assert np.array(repeated_windows.merge_spans(doc, text, start, end)).T.tolist() == [[0, 6, 2, 10], [1, 5, 0, 6], [1, 5, 7, 9], [1, 6, 2, 3]]


def test_rows_with_one_id_or_none_are_separate(make_docs):
    docs = make_docs([PASSAGE, PASSAGE, _text(9, 40), _text(10, 40)], [1, 1, 1, None])
    got = sorted((r.n_words, r.n_removed) for r in repeated_windows.remove_repeated_windows(docs).collect())
    assert got == [(40, 0), (40, 0), (70, 70), (70, 70)]


def test_repeated_passages_are_found_whole(make_docs):
    got = {r.doc_id: r for r in repeated_passages.repeated_passages(make_docs(TEXTS)).collect()}
    expected = {i: sum(inside) for i, (_, inside) in enumerate(_repeats(TEXTS, 50)) if any(inside)}
    assert {i: r.n_repeated_words for i, r in got.items()} == expected
    assert [(s.begin, s.stop) for s in got[5].passages] == [(30, 100)]


def test_simhash_groups_match_all_pairs(make_docs):
    texts = [*TEXTS, _text(1, 90) + " end", _text(1, 90).upper()]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(make_docs(texts)).collect()}
    prints = []
    for t in texts:
        w = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in root if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == root
    kept = simhash.keep_one_of_each_group(make_docs(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_fingerprints_within_three_bits_share_an_anchor(spark):
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2**63, 200)
    two = one.copy()
    for i in range(200):
        for bit in rng.choice(63, i % 4, replace=False):
            two[i] ^= 1 << int(bit)
    distinct = spark.createDataFrame([(int(x),) for x in {*one.tolist(), *two.tolist()}], "fingerprint bigint")
    got = {(r.a, r.b) for r in simhash.linked_fingerprints(distinct).collect()}
    assert got == {(min(a, b), max(a, b)) for a, b in zip(one.tolist(), two.tolist()) if a != b}


def test_quality_counts_and_verdict(make_docs):
    texts = [*TEXTS, "\n".join([_text(7, 12)] * 2 + [_text(8, 80)]), _text(11, 60) + " #*$ <b>"]
    got = {r.doc_id: r for r in repetition.with_quality_counts(make_docs(texts)).withColumn("kept", repetition.passes_rules()).collect()}
    for i, t in enumerate(texts):
        words, c = (t or "").split(), got[i].rule_counts
        (_, inside), = _repeats([t], 3)
        lines = [x for x in (t or "").split("\n") if x.strip()]
        assert (c.n_words, c.word_chars, c.n_dup_lines, c.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), sum(inside))
    assert got[len(texts) - 1].rule_counts.n_symbols == 5
    assert [i for i in got if got[i].kept] == [i for i in got if i in (4, 5, 6, 7, 8, 9, 12, 13)]


def test_benchmark_items_are_found_in_any_case_and_with_edits(spark, make_docs):
    items = [_text(100 + i, 20 + i) for i in range(8)]
    edited = items[3].split()
    edited[10] = "other"
    docs = make_docs([None, "", f"{_text(1, 33)} {items[0].upper()} {_text(2, 9)}", f"{_text(3, 6)} {' '.join(edited)}", _text(4, 500), items[5]])
    table = spark.createDataFrame([*enumerate(items), (0, items[0]), (98, ""), (99, None)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in decontamination.contaminated_documents(docs, table).collect()}
    assert got == {(2, 0, 0), (3, 3, 1), (5, 5, 0)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, table).collect()) == [0, 1, 4]


def test_edited_benchmark_items_are_found_at_the_full_limit():
    rng = random.Random(4)
    items = [_text(1000 + i, 5 + i % 56).split() for i in range(600)]
    texts = []
    for i, item in enumerate(items):  # copies with a fifth of their words edited, made up for the test
        edited = list(item)
        for _ in range(len(item) // 5):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randrange(2)] = rng.choice([[], ["other"]])
        texts.append(f"{_text(3000 + i, 30)} {' '.join(edited)} {_text(5000 + i, 20)}".encode())
    index = decontamination.ItemIndex([(i, " ".join(item).encode()) for i, item in enumerate(items)])
    found = {(d, i): edits for d, i, edits, *_ in decontamination.find_items(texts, index)}
    hashes = [decontamination.hash_words([t]).hash for t in texts]
    exact = {i: decontamination.edit_distance(index.items[i], hashes[i])[0] for i in range(len(items))}
    assert all(exact[i] <= len(item) // 5 for i, item in enumerate(items))
    assert sum(found.get((i, i)) == edits for i, edits in exact.items()) >= decontamination.RECALL * len(items)


def _plain_spans(text):
    """Base spans by Python's regular expressions and checks."""
    digits = lambda found: re.sub("[^0-9]", "", found)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(p) <= 255 for p in f.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda f: 12 <= len(digits(f)) <= 19 and luhn(digits(f))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda f: 9 <= len(digits(f)) <= 15),
    }
    found = [(m.start(), n, m.end()) for n, (pattern, valid) in enumerate(kinds.values()) for m in re.finditer(pattern, text) if valid(m[0])]
    return sorted(found)


def test_personal_data_spans_equal_those_of_plain_patterns(make_docs):
    rng = random.Random(8)
    # made-up numbers and addresses
    parts = ["a.b@c-d.ef", "x@y", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234567", "+1", "😀é", ", ", " ", "\n", "12", "@", ".", "-", "77"]
    texts = ["".join(rng.choices(parts, k=rng.choice([3, 12, 60]))) for _ in range(200)] + ["1.2.3.4 4111 1111 1111 1111 " * 300, None, ""]
    rows = personal_data.find_personal_data(make_docs(texts), personal_data.SpanModel(None, 1.0)).select("row.doc_id", "base", "spans").collect()
    assert {r.doc_id: [(s.start, s.kind, s.end) for s in r.base] for r in rows} == {i: _plain_spans(t or "") for i, t in enumerate(texts)}


def test_a_text_with_very_many_numbers_takes_seconds(make_docs):
    # made-up numbers: every second one is a valid card number
    text = "4111111111111111, 5111, " * 50_000
    began = time.monotonic()
    model = personal_data.SpanModel(None, 1.0)
    assert personal_data.find_personal_data(make_docs([text]), model).select(F.size("base").alias("n")).first().n == 50_000
    assert personal_data.redact(make_docs([text]), model).first().text == "[CARD], 5111, " * 50_000
    assert time.monotonic() - began < 60


def test_personal_data_spans_match_plain_patterns(make_docs):
    # invented addresses and numbers
    texts = [None, "", "a@b.c_d@e.f x@y 1.2.3.4.5 1.2.3.256 😀 4111 1111 1111 1111 +1 (555) 444-3333", "1" * 3000 + " " + "a" * 5000, "4111 1111 1111 1112 +12"]
    model = personal_data.SpanModel(None, 1.0)
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(make_docs(texts), model).select("row.doc_id", "base").collect()}
    found = [(personal_data.KINDS[s.kind], texts[2][s.start : s.end]) for s in rows[2].base]
    assert found == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 444-3333")]
    assert not any(rows[i].base for i in (0, 1, 3, 4))
    clean = {r.doc_id: r.text for r in personal_data.redact(make_docs(texts), model).collect()}
    assert clean[2] == "[EMAIL][EMAIL] x@y [IP].5 1.2.3.256 😀 [CARD] [PHONE]" and clean[0] is None


def test_trees_add_secrets_that_no_name_announces(make_docs):
    # invented credentials
    rng = random.Random(5)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    texts = [f"{_text(i, 9)} token = {secret()} " + "".join(rng.choice("aeioulmnrst") for _ in range(18)) for i in range(120)]
    texts.append(f"left here: {secret()} by mistake")
    docs = make_docs(texts)
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).select("row.doc_id", "spans").collect()}
    # a run of digits in one may also pass for a card number
    assert all([s.end - s.start for s in spans if personal_data.KINDS[s.kind] == "secret"] == [32] for spans in got.values())


def test_rare_secrets_are_found_and_sampled_for_both_halves(make_docs):
    # invented credentials
    texts = [f"{_text(i, 9)} {'aeiou' * 4}{'xyz'[i % 3] * (i % 7)}" for i in range(60)]
    texts[7] += ' token = "q7Zk29fLx0Pw83nVb5Rt"'
    docs = make_docs(texts)
    assert personal_data.redact(docs).where("doc_id = 7").first().text.endswith('token = "[SECRET]"')
    texts[30] += " password: 8fK2mQ94xZr71LpT0vYc"
    sample = personal_data.labelled_candidates(make_docs(texts)).where("label = 1").collect()
    assert sorted(r.held for r in sample) == [False, True]


def test_every_candidate_counts_for_the_trees(make_docs):
    # made-up numbers, none of them equal
    texts = [" ; ".join(f"{20_000_000 + 500 * i + k}" for k in range(500)) for i in range(20)]
    rows = personal_data.labelled_candidates(make_docs(texts)).groupBy("digits").agg(F.sum("weight").alias("n"), F.count("*").alias("rows")).collect()
    assert [(r.digits, r.n) for r in rows] == [(8, 10_000)] and rows[0].rows == 2


def test_splits_of_trees_are_sought_in_all_rows(spark):
    # one row in 15,000 is right, which a part of them would likely miss
    values = [F.when(F.col("id") == 7, 1.0).otherwise(0.0).alias("x"), F.when(F.col("id") == 7, 1.0).otherwise(0.0).alias("label"), F.lit(1.0).alias("weight")]
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.range(15_000).select(values))
    trees = personal_data._trees(15_000)
    assert trees.getMaxBins() ** 2 >= 15_000 and trees.fit(rows).transform(rows).where("prediction = 1").count() == 1


def test_shards_are_balanced_and_numbered(make_docs):
    texts = [_text(i % 900, 5 + i % 40) for i in range(1200)] + [None, ""]
    rows = kd_shards.assign_shards(make_docs(texts), 6).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    assert len(rows) == len(texts) and len(sizes) == 6 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_counts_equal_the_library(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    parts = [" ", " ", "\n", "\t", "'", "s", "re", "ll", "a", "B", "7", ".", "é", "中", " ", "<|endoftext|>", "😀"]
    texts = [*TEXTS, *("".join(rng.choice(parts) for _ in range(n % 90)) for n in range(400))]
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(make_docs(texts), path).collect()}
    assert [got[i] for i in range(len(texts))] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_packing_holds_every_token_once(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*TEXTS, *(_text(i, 20 + 37 * i % 900) for i in range(60))]
    library = Tokenizer.from_file(path)
    rows = packing.pack(make_docs(texts), path).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert sum(r.length for r in rows) > 0.8 * 4096 * len(sequences)


def test_words_give_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["don't. dogs' rock'n'roll... I'll, we'RE. 's ''s (b) ,a", "5. 6.7, a5$$$ É. é, ß$ ΑΣ. e\u0301. 日本語。 ok\u00a0ok",
             "a<|endoftext|>.b x<|ENDOFTEXT|>. Hello, <|startoftext|>, <|a. <|b|>", " . .. ... ", "", "Hello, hello."]
    library = Tokenizer.from_file(path)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    words = packing.WordIds(path)
    for _ in range(2):  # the second time from the words it knows
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode([t.encode() for t in texts])] == expected


def test_main_text_leaves_out_everything_else(spark):
    page = (
        "<html><head><title>T x</title><script>var a = '<p>no</p>';</script></head><body><nav><li><a>Home of all</a></li></nav>"
        "<div class='cookie notice'>We use cookies here</div><div><h1>Title &amp; more</h1><p>First  part<br>goes on<p>Second.</p>"
        "<aside>Read also this</aside><p>Third &eacute;nd.</p></div><div id='comments'><p>first!</p></div><footer>(c) site</footer></body></html>"
    )
    rows = [(0, page, "old"), (1, None, "old"), (2, "", "old"), (3, "<nav>Menu only</nav>", "old"), (0, page, "old")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, html string, text string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(0, "Title & more\nFirst part goes on\nSecond.\nThird énd.")] * 2 + [(1, ""), (2, ""), (3, "")]


@pytest.mark.parametrize(
    "apply",
    [repeated_windows.remove_repeated_windows, repeated_passages.repeated_passages, simhash.near_duplicate_groups, simhash.keep_one_of_each_group,
     repetition.keep_good_documents, personal_data.redact, kd_shards.assign_shards],
)
def test_empty_tables_give_empty_results(make_docs, apply):
    assert apply(make_docs(["x"]).where(F.lit(False))).count() == 0


@pytest.mark.parametrize("page, text", [
    ('<body class="has-sidebar"><article><p>one two three</p></article></body>', "one two three"),
    ('<body><div class="content no-sidebar"><p>one two three</p></div></body>', "one two three"),
    ('<body><div class="sidebar-layout"><p>one two three four</p><div class="sidebar">five</div></div></body>', "one two three four"),
    ("<article><header><h1>A title</h1></header><p>one two three</p></article>", "A title\none two three"),
    ("<article><p>one two<hr>three four</p></article>", "one two\nthree four"),
    ('<header>My site</header><article><p>one two three</p><div class="comments">no no</div></article>', "one two three"),
])
def test_names_of_the_layout_drop_no_article(page, text):
    assert html_text.main_text(page, {}) == text


def test_equal_texts_share_a_shard_if_they_fit(make_docs):
    texts = [_text(i, 40 + i % 30) for i in range(400)] + ["copied " * 100] * 9 + ["twice " * 150] * 2 + ["everywhere " * 60] * 300
    shards = kd_shards.assign_shards(make_docs(texts), 8).collect()
    of_text, sizes = {}, Counter()
    for r in shards:
        of_text.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += r["size"]
    assert all(len(some) == 1 for text, some in of_text.items() if not text.startswith("everywhere"))
    assert len(of_text["everywhere " * 60]) > 1
    assert max(sizes.values()) < 1.05 * min(sizes.values())
