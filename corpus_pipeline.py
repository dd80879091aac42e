"""From raw documents to token ids: a pipeline of five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before
it kept.  ``run`` applies them to ``<sf_dir>/documents.parquet`` and writes each
stage's result to the shared checkpoint folder before the next one starts.

A document is known by its id and text together, so rows that repeat an id with
another text are judged each by its own.  Rows that repeat both are one document to
every stage; the one for near duplicates keeps a single row of it.  Columns
beside those of documents are kept as they are, whatever their names.

Python workers stay alive between stages and keep the memory that they once
needed.  So the stages hand them a few megabytes of text at a time, a setting that
the session keeps, and no task needs two workers at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_sync.llm.byte_pairs import byte_pair_round_trip
from catalog_sync.llm.language import UNKNOWN, fit_languages, language_of
from catalog_sync.llm.queries import tokenizer_file
from catalog_sync.llm.repeated_passages import SPANS, cut_words, repeated_passages
from catalog_sync.llm.set_join import similar_documents
from catalog_sync.llm.storage import stored
from catalog_sync.llm.string_tiling import leaked_items

#: Most text that a Python worker gets at a time.
BATCH_BYTES = "4m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """Set the size of batches for good, as Spark works out a stage's result only after it has returned."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return run_stage


def _keyed(docs: DataFrame) -> DataFrame:
    """``key, text, row``: each document whole in ``row``, out of reach of the columns that a stage adds."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.select(key.alias("key"), "text", F.struct("*").alias("row"))


@_in_small_batches
def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null texts, texts without letters) and fill in missing languages."""
    found = language_of(docs, fit_languages(docs))("text")["language"]
    kept = _keyed(docs).select("row", found.alias("found")).where(F.col("found") != UNKNOWN)
    return kept.select(F.col("row").withField("lang", F.coalesce("row.lang", "found")).alias("row")).select("row.*")


@_in_small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are linked by similar word shingles, keep the one with the smallest id.

    Documents without words are linked with none and stay, one row for each id.
    """
    rows = _keyed(docs)
    others = similar_documents(rows.select("key", "text"), "key").where("key <> component_id").select("key")
    return rows.join(others, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


@_in_small_batches
def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; documents with nothing else go.

    Documents without such a passage stay as they are, null and empty texts too.
    """
    rows = _keyed(docs)
    spans = repeated_passages(rows.select("key", "text"), "key").where(F.size("surplus") > 0).select("key", "surplus")
    spans = stored(spans, "surplus-passages")  # else the tasks that find them would also cut them, with a second worker each

    @F.pandas_udf("string")
    def cut(texts: pd.Series, surplus: pd.Series) -> pd.Series:
        return pd.Series([cut_words(text, found) for text, found in zip(texts, surplus, strict=True)], dtype=object)

    cut = cut.asNondeterministic()  # else the filter below cuts each text a second time
    joined = rows.join(spans, "key", "left")
    left = joined.select("row", "surplus", cut("text", F.coalesce("surplus", F.array().cast(SPANS))).alias("left"))
    left = left.where("surplus IS NULL OR trim(left) <> ''")
    n_chars = F.length("left").cast(docs.schema["n_chars"].dataType)
    return left.select(F.col("row").withField("text", F.col("left")).withField("n_chars", n_chars).alias("row")).select("row.*")


@_in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item; null and empty texts hold none."""
    rows = _keyed(docs)
    leaks = leaked_items(rows.select("key", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "key")
    return rows.join(leaks.select("key").distinct(), "key", "left_anti").select("row.*")


@_in_small_batches
def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text (packed, little-endian, 32 bits), and whether they decode to the same text; a null text has none."""
    both = byte_pair_round_trip(docs, tokenizer_file())
    tokens = docs.select("doc_id", "lang", "source", "text", both("text").alias("both"))
    return tokens.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("both.token_ids") / 4).cast("long").alias("n_tokens"),
        "both.token_ids",
        (F.col("both.decoded") == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


STAGES = [
    ("language", with_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmark_leaks", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
