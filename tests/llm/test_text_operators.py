"""Passages, leaks, languages, shards, likelihoods and urls on small invented rows."""

import json
import math
import random

import numpy as np
import pytest

from catalog_sync.llm.histogram_shards import balanced_shards, grouping_key
from catalog_sync.llm.language import fit_languages, language_of
from catalog_sync.llm.lattice import _forward, expected_pieces, read_lattice, word_likelihoods
from catalog_sync.llm.repeated_passages import cut_words, repeated_passages
from catalog_sync.llm.string_tiling import leaked_items
from catalog_sync.llm.url_filter import LABELLED_URLS, fit_urls, judged_urls
from pyspark.sql import functions as F


def words(rng, n, letters="abcdefg"):
    return ["".join(rng.choice(letters) for _ in range(4)) for _ in range(n)]


def test_repeated_passages_match_all_windows(spark):
    rng = random.Random(8)
    shared = words(rng, 25)
    texts = [words(rng, rng.choice([3, 15, 60])) for _ in range(30)]
    for text in texts[::3]:
        at = rng.randrange(len(text))
        cut = rng.randrange(8)
        text[at:at] = shared[cut : rng.randrange(cut + 8, 26)]
    texts += [texts[4], texts[4], ["same"] * 30]
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(90, None, None), (91, "", None), (None, " ".join(texts[4]), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    size, places = 10, {}
    for i, text in enumerate(texts):
        for at in range(len(text) - size + 1):
            places.setdefault(tuple(text[at : at + size]), []).append((i, at))
    wanted = {}
    for found in places.values():
        for i, at in found if len(found) > 1 else []:
            wanted.setdefault(i, set()).update(range(at, at + size))
    got = {r.doc_id: r for r in repeated_passages(df, min_words=size).collect()}
    assert {i: {w for s in r.repeated for w in range(s.start, s.end)} for i, r in got.items()} == wanted
    kept = [cut_words(" ".join(t), [s.asDict() for s in got[i].surplus] if i in got else None).split() for i, t in enumerate(texts)]
    for passage in places:  # nothing is lost: each passage's words stand somewhere still
        assert set(passage) <= {w for text in kept for w in text}


def test_reordered_benchmark_items_leak(spark):
    rng = random.Random(2)
    item = words(rng, 40)
    texts = [
        words(rng, 30) + item[20:] + words(rng, 9) + item[:20],  # in another order
        words(rng, 30) + item[:12] + words(rng, 30),  # too little of it
        words(rng, 50),
        item,
    ]
    rows = [(i, " ".join(t), 1) for i, t in enumerate(texts)] + [(8, None, 1), (9, "", 1), (3, " ".join(item).upper(), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item int")
    items = spark.createDataFrame([(70, " ".join(item)), (71, "too short"), (72, None)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in leaked_items(docs, items).collect())
    assert got == [(0, 70, 1.0, 2), (3, 70, 1.0, 1), (3, 70, 1.0, 1)]
    assert leaked_items(docs.where("doc_id > 99"), items).collect() == []


def test_short_sentences_leak_in_another_order(spark):
    rng = random.Random(7)
    sentences = [words(rng, 4) for _ in range(6)]
    texts = [[w for i in order for w in sentences[i]] for order in (range(6), (3, 1, 5, 0, 4, 2))]
    items = spark.createDataFrame([(1, " ".join(texts[0]))], "item_id int, text string")
    docs = spark.createDataFrame([(5, " ".join(texts[1]))], "doc_id int, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in leaked_items(docs, items).collect()] == [(5, 1, 1.0)]


def test_items_that_repeat_a_refrain_leak(spark):
    refrain = " ".join(["row", "your", "boat"] * 12)
    items = spark.createDataFrame([(1, refrain)], "item_id int, text string")
    docs = spark.createDataFrame([(5, f"They sang: {refrain}"), (6, "row your boat row your boat")], "doc_id int, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in leaked_items(docs, items).collect()] == [(5, 1, 1.0)]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(" ".join(words(rng, 30, letters)), lang) for lang, letters in (("aa", "abcdeu"), ("bb", "uvwxyz")) for _ in range(60)]
    df = spark.createDataFrame(rows, "text string, lang string")
    model = fit_languages(df.where(F.crc32("text") % 3 != 1))
    found = df.where(F.crc32("text") % 3 == 1).select("lang", language_of(df, model)("text").alias("f")).collect()
    assert found and all(r.f.language == r.lang and 0.5 < r.f.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r.f) for r in odd.select(language_of(odd, model)("text").alias("f")).collect()} == {("und", 0.0)}
    none = fit_languages(df.where("lang = 'cc'"))
    assert df.select(language_of(df, none)("text")["language"]).distinct().collect() == [("und",)]


def test_languages_of_many_copies_are_learnt(spark):
    rng = random.Random(5)
    texts = {lang: [" ".join(words(rng, 30, letters)) for _ in range(3)] for lang, letters in (("aa", "abcdeu"), ("bb", "uvwxyz"))}
    rows = spark.createDataFrame([(text, lang) for lang, found in texts.items() for text in found], "text string, lang string")
    once, copied = (fit_languages(df, max_texts_per_language=3) for df in (rows, rows.crossJoin(spark.range(3000))))
    assert np.array_equal(once.weights, copied.weights) and np.ptp(copied.weights, axis=1).all()


@pytest.mark.parametrize("copies", [0, 400])
def test_shards_are_even_and_whole(spark, copies):
    rng = random.Random(1)
    rows = [(i, "copy" if i < copies else f"text {i}", rng.randrange(1, 90)) for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, size long").withColumn("key", grouping_key(F.col("text"), F.col("doc_id")))
    got = balanced_shards(df, "key", "size", 7).collect()
    assert sorted((r.doc_id, r.text, r["size"]) for r in got) == rows
    total = sum(size for *_, size in rows)
    for shard in range(7):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 7) <= 2 * 90
    assert balanced_shards(df.where("size < 0"), "key", "size", 7).collect() == []


def test_forward_recursion_sums_all_segmentations():
    rng = np.random.default_rng(3)
    size = 6
    logs = [np.log(rng.random((1, size - n))) for n in range(4)]

    def ways(at):
        return 1.0 if at == size else sum(math.exp(logs[n][0, at]) * ways(at + n + 1) for n in range(4) if at + n < size)

    assert _forward(logs, size)[0, -1] == pytest.approx(math.log(ways(0)))


def test_long_pieces_are_part_of_the_lattice(tmp_path):
    pieces = ["Ġ", *"responsibilities-", "Ġresponsibilities", "-" * 17, "-" * 20, "Ġrespons"]
    file = tmp_path / "tokenizer.json"
    file.write_text(json.dumps({"model": {"vocab": {p: i for i, p in enumerate(dict.fromkeys(pieces))}}}), encoding="utf-8")
    lattice = read_lattice(str(file))
    known = {p.replace("Ġ", " "): math.exp(lattice.logs[i]) for i, p in enumerate(dict.fromkeys(pieces))}

    def ways(text):
        sums = [1.0]
        for end in range(1, len(text) + 1):
            sums.append(sum(sums[start] * known.get(text[start:end], 0) for start in range(end)))
        return sums[-1]

    words = ["responsibilities", "-" * 45, "is", "responsibilities-", "-" * 17]
    assert word_likelihoods(lattice, [w.encode() for w in words]) == pytest.approx([math.log(ways(f" {w}")) for w in words])
    expected = expected_pieces(lattice, [w.encode() for w in words], np.arange(1, 6))
    lengths = np.array([len(p) for p in known])
    assert (expected[: len(known)] * lengths).sum() == pytest.approx(sum(n * (len(w) + 1) for n, w in enumerate(words, 1)))


def test_url_rules_come_before_the_learnt_verdict(spark):
    model = fit_urls(spark.createDataFrame(LABELLED_URLS, "host string, path string, blocked int"))
    urls = {  # invented
        "https://A.Example.org/es/5?x#y": ("a.example.org", "/es/5", "example.org/es/", "block"),
        "http://casino.example.org/slots": ("casino.example.org", "/slots", "org/", "allow"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://online-casino.example.net?/a": ("online-casino.example.net", "", None, "block"),
        "https://library.example.net/en/hours": ("library.example.net", "/en/hours", None, "allow"),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    df = spark.createDataFrame([(u, "x") for u in urls], "url string, verdict string")
    for row in judged_urls(df, model, [("org/", "allow"), ("example.org/es/", "block")]).collect():
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")


def test_url_verdicts_on_labels_held_out(spark):
    """Each labelled url is judged by a model that did not learn from it."""
    right = 0
    for fold in range(5):
        learnt = [u for i, u in enumerate(LABELLED_URLS) if i % 5 != fold]
        model = fit_urls(spark.createDataFrame(learnt, "host string, path string, blocked int"))
        held_out = [(f"https://{host}{path}", blocked) for host, path, blocked in LABELLED_URLS[fold::5]]
        judged = judged_urls(spark.createDataFrame(held_out, "url string, blocked int"), model)
        right += judged.where("(verdict = 'block') = (blocked = 1)").count()
    print(f"{right} of {len(LABELLED_URLS)} held-out urls judged right")
    assert right >= 0.7 * len(LABELLED_URLS)
