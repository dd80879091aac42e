"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from catalog_sync.llm import spelling
from catalog_sync.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, times=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return sorted(out, key=str)


def made_up_words(seed):
    """Invented words: families of one to three edits, runs of one letter, accents and very long ones."""
    rng = random.Random(seed)
    counts = {}
    for _ in range(40):
        word = "".join(rng.choice("abcdé") for _ in range(rng.choice([2, 4, 6, 9])))
        for _ in range(8):
            counts[word] = rng.choice([1, 2, 7, 40, 300])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "ab", "ü"]) + word[at + rng.choice([0, 1]) :]
            word = word if len(word) > 1 else word + "ab"
    long = "xyz" * 100
    return counts | {"a" * n: 10 ** (n - 2) for n in range(2, 7)} | {long: 50, long[:77] + long[78:]: 3, long[:-1] + "q": 4}


@pytest.mark.parametrize("seed,block", [(1, 20_000), (2, 5)])
def test_variants_match_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(spelling, "_BLOCK_WORDS", block)  # a small one deals blocks out again
    counts = made_up_words(seed)
    words = spark.createDataFrame([(n, w, "extra") for w, n in counts.items()], "n long, word string, root string")
    assert sorted(map(tuple, spelling_variants(words).collect()), key=str) == brute_force(counts)


def test_empty_table_and_runs(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    texts = spark.createDataFrame([("Ab1cD-ÉÀé÷ x",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.select(letter_runs(texts["text"])).collect()] == [["ab", "cd", "ÉÀé÷", "x"], [], None]
