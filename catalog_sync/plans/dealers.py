"""Dealer data: location-to-company links and users' flags in other systems.

Profiles are reduced to one row per dealer before they meet the users, so a
dealer with many channel rows adds one row to the join, not many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_sync.functions.columns import digits_as_long
from catalog_sync.operators.reconcile import update_from
from catalog_sync.plans.lookups import Lookups

DEALER_SYSTEM = 400  # the dealer system among users' other systems


def dealer_locations(links: DataFrame) -> DataFrame:
    """The location-to-company mirror: the source pairs as they are."""
    return links.select(F.col("location_id").cast("long").alias("location_id"), F.col("comp_id"))


def _with_dealer(users: DataFrame) -> DataFrame:
    return users.withColumn("_dealer", digits_as_long("identifier"))


def deposit_rules(profiles: DataFrame, lookups: Lookups) -> DataFrame:
    """(dealer, deposit_allow_ind) for dealers with a channel of a known
    dealer type: the greatest type flag by binary order (NULL only when all
    are NULL), mapped N -> N, Y or NULL -> Y, anything else -> N."""
    per_dealer = profiles.join(
        lookups.dealer_types().withColumnRenamed("dealer_type", "sales_channel"), "sales_channel", "inner"
    ).groupBy("dealer").agg(F.max("deposit_allow_ind").alias("_flag"))
    return per_dealer.select(
        "dealer",
        F.when(F.col("_flag") == "N", "N").when(F.col("_flag").isNull() | (F.col("_flag") == "Y"), "Y")
        .otherwise("N").alias("deposit_allow_ind"),
    )


def archive_rules(profiles: DataFrame) -> DataFrame:
    """(dealer, archive_ind): Y if any of the dealer's rows is flagged Y."""
    return profiles.groupBy("dealer").agg(
        F.when(F.max(F.coalesce(F.col("archive_ind") == "Y", F.lit(False))), "Y").otherwise("N").alias("archive_ind")
    )


def dealer_deposit_flag(users: DataFrame, profiles: DataFrame, lookups: Lookups) -> DataFrame:
    """Users of the dealer system with their refreshed deposit flag; a user
    whose dealer has no known channel keeps the stored flag."""
    u = _with_dealer(users.where(F.col("system_id") == DEALER_SYSTEM))
    rules = deposit_rules(profiles, lookups).select(F.col("dealer").alias("_dealer"), F.col("deposit_allow_ind").alias("_dep"))
    j = u.join(rules, "_dealer", "left")
    return j.select("user_name", "identifier", F.coalesce("_dep", "deposit_allow_ind").alias("deposit_allow_ind"),
                    F.col("_dep").isNotNull().alias("_matched"))


def dealer_archive_flag(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every user with the refreshed archive flag; unmatched users keep theirs."""
    u = _with_dealer(users)
    rules = archive_rules(profiles).select(F.col("dealer").alias("_dealer"), F.col("archive_ind").alias("_arc"))
    j = u.join(rules, "_dealer", "left")
    return j.select("user_name", "system_id", F.when(F.col("_arc").isNotNull(), F.col("_arc"))
                    .otherwise(F.col("archive_ind")).alias("archive_ind"))


def user_attributes(users: DataFrame, profiles: DataFrame, lookups: Lookups) -> DataFrame:
    """The user table after both refreshes, other columns unchanged."""
    dep = dealer_deposit_flag(users, profiles, lookups).where(F.col("_matched")).select(
        "user_name", F.col("deposit_allow_ind").alias("_dep")
    )
    arc = dealer_archive_flag(users, profiles).select("user_name", F.col("archive_ind").alias("_arc"))
    step1 = update_from(users, dep, ["user_name"], {"deposit_allow_ind": "_dep"})
    return update_from(step1, arc, ["user_name"], {"archive_ind": "_arc"})
