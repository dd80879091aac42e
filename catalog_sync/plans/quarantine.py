"""Source rows that the nightly jobs can't resolve or would count twice."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_sync.functions.columns import digits_as_long
from catalog_sync.operators.sets import union_sources
from catalog_sync.plans.dealers import DEALER_SYSTEM


def overlapping_versions(soc: DataFrame) -> DataFrame:
    """Offer versions that start while an earlier version of their code is still in force."""
    coded = soc.withColumn("_code", F.rtrim("soc"))
    ends = F.struct(F.col("expiration_date").isNull().alias("never"), F.col("expiration_date").alias("end"))
    starts = coded.where(F.col("effective_date").isNotNull()).groupBy("_code", "effective_date").agg(F.max(ends).alias("_last"))
    earlier = Window.partitionBy("_code").orderBy("effective_date").rowsBetween(Window.unboundedPreceding, -1)
    late = starts.withColumn("_before", F.max("_last").over(earlier)).where(
        F.col("_before.never") | (F.col("_before.end") > F.col("effective_date"))
    )
    return coded.join(late.select("_code", "effective_date"), ["_code", "effective_date"], "left_semi").select(*soc.columns)


def _without_match(rows: DataFrame, key: Column, known: DataFrame, known_key: Column) -> DataFrame:
    """Rows whose ``key`` is NULL or equals no ``known_key``."""
    keyed = rows.withColumn("_key", key)
    return keyed.join(known.select(known_key.alias("_key")).distinct(), "_key", "left_anti").select(*rows.columns)


def quarantined_rows(src: Mapping[str, DataFrame]) -> DataFrame:
    """``source_table, item, reason, row`` for each source row to set aside; ``row`` is the row as JSON.

    A row with several faults stands once for each.  Codes compare without
    trailing blanks.
    """
    def codes(code_set: str) -> DataFrame:
        return src["ref_code"].where(F.col("code_set") == code_set)

    def marked(table: str, rows: DataFrame, item: Column, reason: str) -> DataFrame:
        return rows.select(F.lit(table).alias("source_table"), F.rtrim(item).alias("item"), F.lit(reason).alias("reason"),
                           F.to_json(F.struct(*rows.columns)).alias("row"))

    alt = F.rtrim("alt_code")
    markets = src["soc_sub_market"].where(F.trim("sub_market") != "")
    dealer_users = src["user_alt_system"].where(F.col("system_id") == DEALER_SYSTEM)
    return union_sources(
        marked("soc", overlapping_versions(src["soc"]), F.col("soc"), "overlap"),
        marked("soc_sub_market", _without_match(markets, F.rtrim("sub_market"), codes("market"), alt),
               F.col("sub_market"), "unknown_market"),
        marked("rated_feature", _without_match(src["rated_feature"], F.rtrim("feature_code"), src["feature"],
                                               F.rtrim("feature_code")), F.col("feature_code"), "unknown_feature"),
        marked("feature", _without_match(src["feature"], F.rtrim("feature_group"),
                                         codes("charge_type").where(F.col("flag") == "Y"), alt),
               F.col("feature_code"), "unmapped_group"),
        marked("ctn_inv", _without_match(src["ctn_inv"], F.rtrim("ngp"), codes("number_group"), alt),
               F.substring("ctn", 1, 6), "unknown_location"),
        marked("user_alt_system", _without_match(dealer_users, digits_as_long("identifier"), src["dealer_profile"],
                                                 F.col("dealer")), F.col("user_name"), "unknown_dealer"),
    )
