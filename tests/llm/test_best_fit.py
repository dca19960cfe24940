from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from eventkit.llm.best_fit import best_fit_plan, pack_best_fit

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def one_by_one(lengths, capacity):
    """Room left in each sequence when pieces are placed one after the other."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


def test_plan_fills_sequences_like_placing_pieces_one_by_one():
    random.seed(5)
    for _ in range(400):
        capacity = random.choice([1, 5, 16, 37, 100])
        lengths = [random.randint(1, capacity) for _ in range(random.randint(0, 60))] + [random.randint(1, capacity)] * random.choice([0, 50])
        sizes, held = Counter(lengths), defaultdict(list)
        placed = Counter()
        for length, first_place, last_place, first, each, offset in best_fit_plan(sizes, capacity):
            assert first_place == placed[length]
            placed[length] = last_place + 1
            for n in range(last_place + 1 - first_place):
                held[first + n // each].append((offset + n % each * length, length))
        assert placed == sizes
        for pieces in held.values():
            ends = [0]
            for offset, length in sorted(pieces):
                assert offset == ends[-1]
                ends.append(offset + length)
            assert ends[-1] <= capacity
        assert sorted(capacity - sum(n for _, n in pieces) for pieces in held.values()) == one_by_one(lengths, capacity)


def test_sequences_hold_all_tokens_once(make_docs):
    random.seed(6)
    texts = [None, "", "word", "word", "many words " * 300] + [" ".join(random.choices(["alpha", "beta", "gamma", "42"], k=random.randint(1, 60))) for _ in range(80)]
    docs = make_docs(texts)
    rows = pack_best_fit(docs.union(docs.where("doc_id = 4")), PATH, capacity=64).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        copies = 2 if i == 4 else 1
        want = [(n, start, ids[start : start + 64]) for n, start in enumerate(range(0, len(ids), 64))] * copies
        assert sorted((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in pieces[i]) == sorted(want)
    for some in sequences.values():
        ends = [0]
        for row in sorted(some, key=lambda r: r.offset):
            assert row.offset == ends[-1] and 4 * row.length == len(row.ids)
            ends.append(row.offset + row.length)
        assert ends[-1] <= 64
    assert len(sequences) == len(one_by_one([r.length for r in rows], 64))


def test_empty_table(make_docs):
    assert pack_best_fit(make_docs(["x"]).where("false"), PATH).count() == 0
