"""The similarity join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from catalog_sync.llm import set_join
from catalog_sync.llm.set_join import similar_documents

WORD = "\x20\t\n\x0b\x0c\r"


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(sets[i]), find(i)) for i in sets)


def made_up_rows(seed):
    """Invented texts: families of near copies, a shared passage, exact copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeXYZ") for _ in range(3))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 8, 40, 90]))]
        if rng.random() < 0.6:
            base[2:2] = passage
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "one", "ONE ", "one two", "one  two", "a b", "é É"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(set_join, "_HOT", 5)  # so that the small table has hot shingles
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, n long").repartition(4)
    got = sorted(map(tuple, similar_documents(docs).collect()))
    assert got == brute_force(rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, token string"
    assert similar_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f", None), (4, "a b c d e f", "x"), (4, "a b c d e f", "x"), (3, "A b c d e f", None)]
    got = similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == [(3, 2, 3), (4, 2, 3), (4, 2, 3), (None, 2, None)]


def test_sixteen_bits_settle_clear_pairs_only():
    rng = np.random.default_rng(3)
    for kept, verdict in ((990, True), (500, False), (890, None)):  # 889 of 1000 shingles in common make a link
        a = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
        b = np.concatenate([a[:kept], rng.integers(0, 1 << 63, 1000 - kept, dtype=np.uint64)])
        assert set_join._brief_verdict(a.astype(np.uint16), b.astype(np.uint16), 80) is verdict


def test_long_near_copies_match_all_pairs(spark):
    """Invented texts of 600 words whose copies differ in up to 30: clear links, close calls and none."""
    rng = random.Random(5)
    texts = []
    for _ in range(4):
        base = [f"w{rng.randrange(10**6)}" for _ in range(600)]
        for changes in (0, 2, 10, 12, 13, 14, 15, 30):
            copy = list(base)
            for at in rng.sample(range(600), changes):
                copy[at] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, similar_documents(docs).collect())) == brute_force(rows)
