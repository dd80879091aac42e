"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from catalog_sync.llm import phrases
from catalog_sync.llm.phrases import best_phrases, collocations
from catalog_sync.llm.quotient_filter import PhraseLayout


def counted(rows, max_words):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = re.findall("[^ \t]+", re.sub("[A-Z]", lambda x: x[0].lower(), piece))
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    return counts, totals


def brute_force(rows, max_words, min_count, percent=50):
    counts, totals = counted(rows, max_words)
    out = []
    for lang, found in counts.items():
        longer = Counter()
        for phrase, a in found.items():
            for size in range(2, len(phrase)) if a >= min_count else ():
                for i in range(len(phrase) - size + 1):
                    inner = phrase[i : i + size]
                    longer[inner] = max(longer[inner], a)
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= min_count and not (longer[phrase] and 100 * longer[phrase] >= percent * a):
                parts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, (left, right) = min((10**6 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
                out.append((lang, " ".join(phrase), a, left, right, totals[lang], score))
    return sorted(out)


def made_up_rows():
    """Invented texts with set phrases, a hot word, copies and odd rows."""
    rng = random.Random(3)
    words = [*"abcdefgh", "the", "É", "x-y"]
    rows = []
    for _ in range(150):
        text = " ".join(rng.choice(words + ["New York", "in the end", "the the"]) + rng.choice(["", "", "", ",", "\t"]) for _ in range(30))
        rows.append((text, rng.choice(["en", "en", "de", None])))
    return rows + [rows[0]] * 12 + [(None, "en"), ("", None), (" .,\n", "fr"), ("alone", "es"), ("und und", "und")]


@pytest.mark.parametrize("max_words,step", [(3, 8), (4, 3), (2, 8)])
def test_scores_match_counts_of_every_phrase(spark, monkeypatch, max_words, step):
    monkeypatch.setattr(phrases, "_CHUNK_BYTES", 2000)  # so that the small table has many filters,
    monkeypatch.setattr(phrases, "_MERGED_BITS", 8)  # merged in several exchanges
    monkeypatch.setattr(phrases, "_STEP", step)
    monkeypatch.setattr(phrases, "_COMMON", 20)
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, i, g) for i, (t, g) in enumerate(rows)], "text string, n long, lang string").repartition(3)
    found = collocations(docs, max_words=max_words, min_count=5)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, max_words, 5)


def test_best_of_each_group(spark):
    rows = [("en", f"p{i % 7} q{i}", i % 3, i % 2) for i in range(50)] + [("de", "a b", 1, 1)]
    got = best_phrases(spark.createDataFrame(rows, "group string, phrase string, score long, a long"), 5).collect()
    want = sorted((r for r in rows if r[0] == "en"), key=lambda r: (-r[2], -r[3], r[1]))[:5]
    assert sorted((r["rank"], r["phrase"]) for r in got if r["group"] == "en") == [(i + 1, r[1]) for i, r in enumerate(want)]
    assert [r["rank"] for r in got if r["group"] == "de"] == [1]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


@pytest.mark.parametrize("id_bits,words", [(1, 2), (3, 3), (19, 3), (32, 4)])
def test_filters_lose_nothing(id_bits, words):
    layout = PhraseLayout(id_bits, words)
    ids = np.random.default_rng(id_bits).zipf(1.3, 5000) % (1 << id_bits)
    want = Counter()
    for size in range(2, words + 1):
        want.update(x for x in zip(*(ids[i:].tolist() for i in range(size))) if 0 not in x)
    known = min(4, layout.high_bits)
    filters = [f for size in range(2, words + 1) for f in layout.split(layout.counted(ids, size), known)]
    merged = layout.merged(layout.unpacked(packed, first, known) for first, packed in filters)
    got = {tuple(x for x in row if x): n for row, n in zip(layout.phrases(merged).tolist(), merged.counts.tolist())}
    assert got == want
