"""Each stage of the corpus pipeline on made-up documents with odd rows and clashing columns."""

import random
import re

import pyarrow as pa
import pytest

import corpus_pipeline as pipeline

EXTRA = ("key", "row", "surplus", "found", "_found", "range", "component_id", "left")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` string" for c in EXTRA)


def text_of(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


PASSAGE, ITEM = text_of(1, 60), text_of(2, 40)
TEXTS = [
    (1, text_of(3, 80)),
    (2, text_of(3, 80)),  # a copy
    (3, f"{text_of(4, 90)} {PASSAGE}"),
    (4, f"{PASSAGE} {text_of(5, 90)}"),
    (5, f"{text_of(6, 20)} {ITEM}"),
    (5, f"{text_of(6, 20)} {ITEM}"),  # a repeated row
    (6, None),
    (7, ""),
    (8, "12 34"),
]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def documents(spark, texts=TEXTS):
    rows = [(i, text, "xx" if i % 2 else None, "web", len(text or ""), *EXTRA) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


KEPT = {
    "language": [1, 2, 3, 4, 5, 5],
    "near_duplicates": [1, 3, 4, 5, 6, 7, 8],
    "repeated_passages": [1, 3, 4, 5, 5, 6, 7, 8],
    "benchmark_leaks": [1, 2, 3, 4, 6, 7, 8],
}


@pytest.mark.parametrize("name", KEPT)
def test_a_stage_keeps_clean_documents_and_their_columns(spark, folder, name):
    docs, stage = documents(spark), dict(pipeline.STAGES)[name]
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    rows = sorted(got.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == KEPT[name]
    assert all(tuple(r[c] for c in EXTRA) == EXTRA for r in rows)
    texts = dict(TEXTS)
    if name == "repeated_passages":
        texts[4] = text_of(5, 90)
    assert all(r.text == texts[r.doc_id] and r.n_chars == len(r.text or "") for r in rows if r.text is not None)
    if name == "language":
        assert {r.lang for r in rows} == {"xx"}
    assert stage(spark, documents(spark, []), folder).collect() == []


def test_tokens_decode_to_each_text(spark, folder):
    got = pipeline.as_tokens(spark, documents(spark), folder).collect()
    assert len(got) == len(TEXTS) and all(r.decodes for r in got)
    assert {r.doc_id for r in got if r.n_tokens == 0} == {6, 7}


@pytest.mark.parametrize("name", dict(pipeline.STAGES))
def test_a_stage_ends_with_one_python_worker_for_each_task(spark, folder, name):
    plan = dict(pipeline.STAGES)[name](spark, documents(spark), folder)._jdf.queryExecution().executedPlan().toString()
    initial = plan.split("== Initial Plan ==")[-1]
    assert len(re.findall(r"ArrowEvalPython|MapInArrow|MapInPandas", initial)) <= 1


def test_python_gets_texts_in_small_batches(spark, folder):
    docs = documents(spark, [(i, "ab " * 100_000) for i in range(60)]).coalesce(1)  # 18 MB
    pipeline.with_language(spark, docs, folder)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    assert max(r.size for r in docs.select("text").mapInArrow(sizes, "size long").collect()) < 5 << 20
