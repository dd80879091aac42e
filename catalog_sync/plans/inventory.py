"""Phone-number inventory: network codes, number-group locations and the
per-exchange availability tables (general pool and all pools).

An exchange is the NPA (digits 1-3) plus NXX (digits 4-6) of a number.  The
inventory is the largest source, so both exchange tables come from one
scan and one grouped aggregate with conditional counts; the aggregate
combines map-side, so a hot exchange or number group never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_sync.functions.columns import concat_key, rtrim_null, slice_text
from catalog_sync.operators.aggregates import date_envelope
from catalog_sync.operators.filters import is_open
from catalog_sync.operators.joins import join_derived_key, not_in
from catalog_sync.operators.reconcile import upsert_with_tombstones
from catalog_sync.plans.lookups import Lookups
from catalog_sync.plans.rate_plans import ACTOR
from catalog_sync.session import ts_lit

GENERAL_POOL = "GNRL"  # number pool offered to ordinary customers
AVAILABLE = "AA"  # status of a number free for assignment
NETWORK_CODE_SET = "SIM MNC"  # reference-code set listing SIM network codes


def network_codes(networks: DataFrame, lookups: Lookups) -> DataFrame:
    """Rows to append to the mobile-network table: SIM network codes not yet
    present.  The test is ``NOT IN``: one NULL code in the table blocks
    every append."""
    src = lookups.code_set(NETWORK_CODE_SET).select(
        F.col("alt_code").alias("mnc"), F.col("description").alias("name"), F.col("description")
    )
    return not_in(src, networks, "mnc")


def unseen_codes(source: DataFrame, key: str, target: DataFrame, target_key: str) -> DataFrame:
    """Distinct non-NULL source codes absent from the target, with ``NOT IN``
    semantics (a NULL target code blocks every code)."""
    return not_in(source.select(key).distinct().where(F.col(key).isNotNull()), target, key, target_key)


def number_locations(lookups: Lookups) -> DataFrame:
    """Phone-number locations, one per number group.  Characters 1-3 of the
    group's description name its market (NULL when unknown) and characters
    5-204 are the label."""
    groups = lookups.code_set("number_group").select(
        F.col("code").alias("location_code"), F.col("alt_code").alias("alt_location_code"),
        F.col("description").alias("_desc"),
    )
    mk = lookups.markets().groupBy(F.col("alt_market_code").alias("_mk")).agg(F.min("market_id").alias("market_id"))
    out = join_derived_key(groups, mk, F.substring(F.col("_desc"), 1, 3), "_mk", "left")
    return out.select(
        "location_code", "alt_location_code", "market_id", slice_text("_desc", 5, 200).alias("description")
    )


def exchange_counts(ctn_inv: DataFrame) -> DataFrame:
    """One scan of the inventory: per (npa, nxx), available numbers and the
    least number group, for the general pool and for all pools.

    Columns: npa, nxx, general_rows, general_available, general_ngp,
    all_available, all_ngp.
    """
    general = F.rtrim(F.col("nl")) == GENERAL_POOL
    avail = F.col("ctn_status") == AVAILABLE
    inv = ctn_inv.select(
        F.substring("ctn", 1, 3).alias("npa"), F.substring("ctn", 4, 3).alias("nxx"),
        F.coalesce(general, F.lit(False)).alias("_gen"), F.coalesce(avail, F.lit(False)).alias("_avail"), "ngp",
    )
    # Counts alone hash-aggregate; the least text would sort every row, so it is taken of the small result.
    groups = inv.groupBy("npa", "nxx", "ngp").agg(
        F.count_if(F.col("_gen")).alias("general_rows"),
        F.count_if(F.col("_gen") & F.col("_avail")).alias("general_available"),
        F.count_if(F.col("_avail")).alias("all_available"),
    )
    return groups.groupBy("npa", "nxx").agg(
        F.sum("general_rows").alias("general_rows"),
        F.sum("general_available").alias("general_available"),
        F.min(F.when(F.col("general_rows") > 0, F.col("ngp"))).alias("general_ngp"),
        F.sum("all_available").alias("all_available"),
        F.min("ngp").alias("all_ngp"),
    )


def open_ranges(npa_nxx_lr: DataFrame, as_of) -> DataFrame:
    """Per exchange, the earliest start and latest non-NULL end of its open
    number ranges (a dated end beats an open one)."""
    return date_envelope(
        npa_nxx_lr.where(is_open("expiration_date", as_of)), ["npa", "nxx"], "effective_date", "expiration_date"
    )


def _exchanges(counts: DataFrame, locations: DataFrame, ranges: DataFrame, as_of, pool: str) -> DataFrame:
    if pool == "general":
        base = counts.where(F.col("general_rows") > 0).select(
            "npa", "nxx", F.col("general_available").alias("num_available"), F.col("general_ngp").alias("ngp")
        )
    else:
        base = counts.select("npa", "nxx", F.col("all_available").alias("num_available"), F.col("all_ngp").alias("ngp"))
    loc = locations.select(
        F.col("alt_location_code").alias("ngp"), "market_id", "description",
        F.col("location_code").alias("phone_number_location_code"),
    )
    kept = base.join(loc, "ngp", "inner")
    rng = ranges.withColumn("_has_range", F.lit(True))
    j = kept.join(rng, ["npa", "nxx"], "left")
    has = F.col("_has_range").isNotNull()
    return j.select(
        "npa", "nxx", F.concat("npa", "nxx").alias("npanxx"), "market_id", "description",
        "phone_number_location_code", "num_available",
        F.when(has, F.col("start_date")).otherwise(ts_lit(as_of)).alias("start_date"),
        F.when(has, F.col("end_date")).otherwise(ts_lit(as_of)).alias("end_date"),
        has.alias("has_range"),
    )


EXCHANGE_COLUMNS = [
    "npanxx", "market_id", "description", "phone_number_location_code", "num_available", "start_date", "end_date",
]


def prefix_inventory(counts: DataFrame, locations: DataFrame, ranges: DataFrame, as_of) -> DataFrame:
    """General-pool exchanges whose least number group has a location, with
    available numbers, market, label and range dates (both ``as_of`` for an
    exchange with no open range).  Carries npa, nxx and ``has_range``."""
    return _exchanges(counts, locations, ranges, as_of, "general")


def prefix_inventory_all(counts: DataFrame, locations: DataFrame, ranges: DataFrame, as_of) -> DataFrame:
    """:func:`prefix_inventory` over every pool."""
    return _exchanges(counts, locations, ranges, as_of, "all")


def refresh_exchanges(target: DataFrame, exchanges: DataFrame, as_of, actor: str = ACTOR) -> DataFrame:
    """Upsert tonight's exchanges into an exchange table.  Exchanges that
    vanished get ``num_available = -1``; their audit stamp is set on the first
    absence only."""
    return upsert_with_tombstones(
        target, exchanges.select(*EXCHANGE_COLUMNS), ["npanxx"],
        ["market_id", "description", "phone_number_location_code", "num_available", "start_date", "end_date"],
        "num_available", as_of, actor,
    )


def exchange_availability_counts(ctn_inv: DataFrame) -> DataFrame:
    """Per number group (NULL its own group): numbers, available numbers in
    all pools and in the general pool."""
    avail = F.coalesce(F.col("ctn_status") == AVAILABLE, F.lit(False))
    general = F.coalesce(F.rtrim(F.col("nl")) == GENERAL_POOL, F.lit(False))
    return ctn_inv.groupBy("ngp").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(avail).cast("long").alias("available_all"),
        F.count_if(avail & general).cast("long").alias("available_general"),
    )


def exchanges_without_ranges(exchanges: DataFrame) -> DataFrame:
    """Exchanges whose dates fell back to the run instant (no open range)."""
    return exchanges.where(~F.col("has_range")).select("npa", "nxx")


def exchange_key(npa: Column, nxx: Column) -> Column:
    return concat_key(rtrim_null(npa), rtrim_null(nxx))


def market_number_availability(general: DataFrame, all_pools: DataFrame) -> DataFrame:
    """Per market (NULL for exchanges of an unknown market): exchanges and
    available numbers in the general pool and over every pool.

    Both inputs are exchange tables (one row per exchange), so each side is
    one small grouped aggregate before the full outer join on the market.
    """
    g = general.groupBy("market_id").agg(
        F.count(F.lit(1)).cast("long").alias("general_exchanges"),
        F.sum("num_available").cast("long").alias("available_general"),
    )
    a = all_pools.groupBy("market_id").agg(
        F.count(F.lit(1)).cast("long").alias("all_exchanges"),
        F.sum("num_available").cast("long").alias("available_all"),
    )
    j = g.alias("g").join(a.alias("a"), F.col("g.market_id").eqNullSafe(F.col("a.market_id")), "full")
    zero = F.lit(0).cast("long")
    return j.select(
        F.coalesce(F.col("g.market_id"), F.col("a.market_id")).alias("market_id"),
        F.coalesce("general_exchanges", zero).alias("general_exchanges"),
        F.coalesce("available_general", zero).alias("available_general"),
        F.coalesce("all_exchanges", zero).alias("all_exchanges"),
        F.coalesce("available_all", zero).alias("available_all"),
    )
