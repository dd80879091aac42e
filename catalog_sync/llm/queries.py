"""Queries that apply the operators of this package to a folder of tables.

Each takes ``(spark, sf_dir)`` and reads ``<sf_dir>/<table>.parquet``.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_sync.llm.byte_pairs import byte_pair_round_trip
from catalog_sync.llm.histogram_shards import balanced_shards, grouping_key
from catalog_sync.llm.language import fit_languages, language_of
from catalog_sync.llm.lattice import count_words, fit_lattice, read_lattice, text_likelihoods
from catalog_sync.llm.phrases import best_phrases, collocations
from catalog_sync.llm.quality_rules import MEASURES, learn_rules, measures, text_statistics
from catalog_sync.llm.repeated_passages import repeated_passages
from catalog_sync.llm.set_join import similar_documents
from catalog_sync.llm.spelling import letter_runs, spelling_variants
from catalog_sync.llm.storage import stored
from catalog_sync.llm.string_tiling import leaked_items
from catalog_sync.llm.url_filter import LABELLED_URLS, fit_urls, judged_urls
from catalog_sync.llm.vector_search import nearest_vectors

#: Verdicts for whole hosts and parts of them, ahead of the learnt one.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """A fixed random part of the documents, by id; 0 without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings by cosine of every fiftieth one."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in whatever order."""
    return leaked_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the labelled documents."""
    docs = _table(spark, sf_dir, "documents")
    model = fit_languages(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language_of(docs, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's token ids and of the text they decode to."""
    docs = _table(spark, sf_dir, "documents")
    both = docs.select("doc_id", byte_pair_round_trip(docs, tokenizer_file())("text").alias("both"))
    return both.select(
        "doc_id",
        (F.octet_length("both.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.token_ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to let each page's url through, by rules or else by what its characters suggest."""
    model = fit_urls(spark.createDataFrame(LABELLED_URLS, "host string, path string, blocked int"))
    judged = judged_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), model, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_chance")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in 24 shards of nearly equal bytes, equal texts side by side."""
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        grouping_key(F.col("text"), F.col("doc_id")).alias("key"),
    )
    return balanced_shards(docs, "key", "size", 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of fifty words and more that stand in the documents more than once."""
    return repeated_passages(_table(spark, sf_dir, "documents"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of each document, learnt from nine tenths of them."""
    docs = _table(spark, sf_dir, "documents")
    counts = count_words(docs.where(_fold(10) != 0))
    lattice = fit_lattice(read_lattice(tokenizer_file()), counts)
    return text_likelihoods(docs, counts, lattice).select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def similar_document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by 80 % or more."""
    return similar_documents(_table(spark, sf_dir, "documents"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    best = best_phrases(collocations(_table(spark, sf_dir, "documents")), 2000)
    return best.select(F.col("group").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to keep: none that are short or repeat themselves, nor any that the learnt rules reject."""
    counts = stored(text_statistics(_table(spark, sf_dir, "documents"), "doc_id"), "quality-statistics")
    labelled = counts.join(_table(spark, sf_dir, "labels").select("doc_id", "quality"), "doc_id")
    rules = learn_rules(labelled, F.col("quality") == 0, F.crc32(F.col("doc_id").cast("string")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = [c for c in counts.columns if c not in MEASURES]
    judged = counts.select(*counted, failed.alias("base_failed"), *measures()).withColumn("rule", rules.rejected_by())
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"),
        "rule",
    )


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the spelling variants of the documents' words.

    One in 199 occurrences, chosen by a hash of document and word, loses a
    character first, so that every table has misspellings to find.
    """
    runs = _table(spark, sf_dir, "documents").select("doc_id", F.explode(letter_runs(F.col("text"))).alias("run"))
    chance = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    at = (F.col("chance") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = runs.withColumn("chance", chance).select(F.when(F.col("chance") % 199 == 0, shorter).otherwise(F.col("run")).alias("word"))
    counts = words.where(F.length("word") >= 6).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return spelling_variants(counts.where("n >= 5"))
