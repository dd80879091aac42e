"""Plan history from dated sources: many nights of the plan import at once.

The sources keep the dates of every version, market, feature and rate, so what
each night would have extracted follows from one pass over them.  All nights
of a plan in a market are then replayed in order within one row, by a fold that
yields all its versions.  The IDs are given in one pass at the end.  The number
of joins and shuffles doesn't depend on the number of nights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_sync.functions.columns import rtrim_null, trimmed_in
from catalog_sync.operators.aggregates import latest_end
from catalog_sync.operators.filters import any_differs, is_effective, is_open
from catalog_sync.operators.ids import assign_ids
from catalog_sync.operators.joins import join_wildcard, lookup_default
from catalog_sync.plans.links import CUSTOM_CALL_FEATURE, PLAN_PRICE_FEATURE
from catalog_sync.plans.lookups import Lookups
from catalog_sync.plans.rate_plans import PLAN_PRICING_FEATURES, UPDATE_ON, VERSION_ON, saleable_offers
from catalog_sync.session import cut_lineage, ts_lit

#: The first of each month from January 2025 to June 2026.
MONTHLY_NIGHTS = [f"{2025 + month // 12}-{month % 12 + 1:02}-01 00:00:00" for month in range(18)]

KEYS = ["rate_plan_code", "market_id"]
_DETAILS = {
    "name": "string",
    "rate_plan_type_code": "string",
    "service_type_code": "string",
    "activation_level_code": "string",
    "contract_id": "bigint",
    "price": "decimal(18,2)",
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "external_id": "bigint",
}
_VERSION = _DETAILS | {"expired": "string", "inserted_at": "timestamp_ntz"}
_VERSIONS = f"array<struct<{','.join(f'{name}:{kind}' for name, kind in _VERSION.items())}>>"


def _dated_markets(versions: DataFrame, sub_market: DataFrame, lookups: Lookups) -> DataFrame:
    """(code, effective_date, market_id, market_end): each version's markets and how long they last.

    A version without market rows, or with a blank market, is sold in every one.
    """
    rows = sub_market.select(
        rtrim_null("soc").alias("code"),
        "effective_date",
        F.col("expiration_date").alias("market_end"),
        rtrim_null("sub_market").alias("alt_market_code"),
    )
    listed = versions.select("code", "effective_date").distinct().join(rows, ["code", "effective_date"], "left")
    markets = lookups.markets().select("alt_market_code", "market_id")
    reached = join_wildcard(listed, markets, "alt_market_code")
    return reached.groupBy("code", "effective_date", "market_id").agg(latest_end("market_end").alias("market_end"))


def _dated_prices(rated_feature: DataFrame, pp_rc_rate: DataFrame) -> DataFrame:
    """(code, effective_date, feature_code, rate, price_end) of the features that carry a plan's price."""
    key = [rtrim_null("soc").alias("code"), F.col("effective_date"), rtrim_null("feature_code").alias("feature_code")]
    pricing = trimmed_in("feature_code", *PLAN_PRICING_FEATURES)
    features = rated_feature.where(pricing).select(*key, F.col("expiration_date").alias("price_end"))
    features = features.groupBy("code", "effective_date", "feature_code").agg(latest_end("price_end").alias("price_end"))
    rates = pp_rc_rate.where(pricing & trimmed_in("rc_type", "R")).select(*key, "rate", F.col("expiration_date").alias("rate_end"))
    priced = features.join(rates, ["code", "effective_date", "feature_code"])
    return priced.withColumn("price_end", F.least("price_end", "rate_end")).drop("rate_end")


def _nightly_extracts(soc: DataFrame, sub_market: DataFrame, rated_feature: DataFrame, pp_rc_rate: DataFrame,
                      lookups: Lookups, nights: Sequence) -> DataFrame:
    """One row per plan, market and night on which the plan is saleable there.

    ``on_sale`` lists the external IDs of the saleable versions; ``plan`` is the
    catalog row that the night extracts, NULL without a price.
    """
    offers = saleable_offers(soc, "plan", None)
    for on, lookup, key, value, out, default in (
        ("alt_rate_plan_type", lookups.by_alt("rate_plan_type"), "alt_code", "code", "rate_plan_type_code", "X"),
        ("alt_service_type", lookups.by_alt("service_type"), "alt_code", "code", "service_type_code", "PCS"),
        ("soc_level_code", lookups.by_alt("activation_level"), "alt_code", "code", "activation_level_code", "S"),
        ("minimum_no_months", lookups.contracts(), "contract_length", "contract_id", "contract_id", F.lit(3).cast("long")),
    ):
        offers = lookup_default(offers, lookup, on, key, value, out, default)
    rows = offers.join(_dated_markets(offers, sub_market, lookups), ["code", "effective_date"]).join(
        _dated_prices(rated_feature, pp_rc_rate), ["code", "effective_date"], "left"
    )
    sale_end = F.least("expiration_date", "sale_exp_date", "market_end")
    on_sale = F.filter(
        F.array(*map(ts_lit, nights)), lambda night: (night > F.col("effective_date")) & (sale_end.isNull() | (night < sale_end))
    )
    rows = rows.withColumn("night", F.explode(on_sale)).withColumns(
        {"price": F.col("rate").cast("decimal(18,2)"), "start_date": F.col("sale_eff_date"), "end_date": F.col("sale_exp_date")}
    )
    priced = F.col("feature_code").isNotNull() & (F.col("price_end").isNull() | (F.col("price_end") > F.col("night")))
    # The greatest rate wins, then the latest version, then the greatest feature code.
    best = F.max(F.when(priced, F.struct("rate", "effective_date", "feature_code", F.struct(*_DETAILS).alias("plan"))))
    return rows.groupBy(F.col("code").alias("rate_plan_code"), "market_id", "night").agg(
        F.collect_set(F.struct("external_id")).alias("on_sale"), best.getField("plan").alias("plan")
    )


def _after_night(versions: Column, night: Column) -> Column:
    """A plan's versions after one more night; only the last of them can be live."""
    last = F.get(versions, F.size(versions) - 1)
    at, plan = night["night"], night["plan"]
    live = F.coalesce((last["expired"] == "N") & (last["end_date"].isNull() | (last["end_date"] > at)), F.lit(False))
    found = F.coalesce(F.exists(night["on_sale"], lambda x: x["external_id"].eqNullSafe(last["external_id"])), F.lit(False))
    changed = any_differs([(last[c], plan[c], mode) for c, mode in VERSION_ON.items()])
    edited = any_differs([(last[c], plan[c], mode) for c, mode in UPDATE_ON.items()])
    stays = live & found & (plan.isNull() | ~changed)
    closes = live & ~stays
    updates = stays & plan.isNotNull() & edited

    def value(name: str) -> Column:
        out = F.when(updates, plan[name]).otherwise(last[name]) if name in UPDATE_ON else last[name]
        closed = {"end_date": at, "expired": F.lit("Y")}
        return (F.when(closes, closed[name]).otherwise(out) if name in closed else out).alias(name)

    none = F.array().cast(_VERSIONS)
    opened = F.struct(*[plan[c].alias(c) for c in _DETAILS], F.lit("N").alias("expired"), at.alias("inserted_at"))
    return F.concat(
        F.slice(versions, 1, F.greatest(F.size(versions) - 1, F.lit(0))),
        F.when(last.isNull(), none).otherwise(F.array(F.struct(*map(value, _VERSION))).cast(_VERSIONS)),
        F.when(plan.isNull() | stays, none).otherwise(F.array(opened).cast(_VERSIONS)),
    )


def plan_history(sources: Sequence[tuple[Sequence, Mapping[str, DataFrame]]], lookups: Lookups) -> DataFrame:
    """The plan table after many nights of the plan import, from an empty one.

    ``sources`` lists (nights, tables): run instants in order, and the ``soc``,
    ``soc_sub_market``, ``rated_feature`` and ``pp_rc_rate`` that stood then.

    Each night closes plans that are no longer saleable, gives changed ones a
    new version, updates name and dates in place and inserts new ones.  A plan
    that was closed or has ended gets a new row once it is saleable again.
    ``inserted_at`` is the night a row appeared; IDs follow it, then plan code and market.
    """
    extracts = reduce(
        DataFrame.unionByName,
        [_nightly_extracts(t["soc"], t["soc_sub_market"], t["rated_feature"], t["pp_rc_rate"], lookups, at) for at, t in sources],
    )
    nights = [ts_lit(night) for at, _ in sources for night in at]
    plans = extracts.groupBy(*KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("night", F.struct("on_sale", "plan")))).alias("found")
    )
    every_night = F.transform(
        F.array(*nights),
        lambda night: F.struct(
            night.alias("night"),
            F.col("found")[night]["on_sale"].alias("on_sale"),
            F.col("found")[night]["plan"].alias("plan"),
        ),
    )
    folded = plans.select(*KEYS, every_night.alias("nights")).select(
        *KEYS, F.explode(F.aggregate("nights", F.array().cast(_VERSIONS), _after_night)).alias("version")
    )
    rows = folded.select(*KEYS, "version.*")
    return assign_ids(rows, ["inserted_at", *KEYS], "rate_plan_id").select(
        "rate_plan_id", *KEYS, *[c for c in _DETAILS if c != "external_id"], "expired", "external_id", "inserted_at"
    )


def spending_limits(plans: DataFrame, account_types: DataFrame, lookups: Lookups, types: Sequence[str]) -> DataFrame:
    """Each plan's market limit, if its offer is sold to one of the account ``types``.

    ``plans`` may hold closed rows, which keep their limit.  ``account_types`` has
    ``rate_plan_code, alt_account_type``.  Of several rows for a market the greatest
    amount counts; plans without a limit have NULL.
    """
    types_of = account_types.join(lookups.by_alt("rate_plan_type").withColumnRenamed("alt_code", "alt_account_type"), "alt_account_type")
    limited = types_of.where(F.col("code").isin(*types)).select("rate_plan_code", F.lit(True).alias("limited")).distinct()
    amounts = lookups.markets().groupBy("market_id").agg(F.max("credit_limit").alias("amount"))
    return plans.join(limited, "rate_plan_code", "left").join(amounts, "market_id", "left").select(
        "rate_plan_id", "rate_plan_code", "market_id", F.when(F.col("limited"), F.col("amount")).alias("spending_limit")
    )


def plan_charge_links(plans: DataFrame, charges: DataFrame, rated_feature: DataFrame, overrides: DataFrame,
                      nights: Sequence) -> DataFrame:
    """All plan-to-charge links after each of ``nights``, from none.

    A night stages a link for each feature in force of each unexpired plan that
    is a charge.  ``STD`` is coded ``$`` and ``CPKG`` ``-``; for others a code
    kept by hand before the night counts, even NULL, else ``I``.  Open links of
    started plans close unless they are staged with the same code; staged ones
    without an open link open, but for ``X`` (excluded) and NULL.

    ``plans`` is a plan history, ``charges`` lists ``charge_code``, ``overrides``
    has one row per plan and charge.
    """
    key = ["rate_plan_id", "charge_code"]
    by_hand = overrides.select(
        rtrim_null("rate_plan_code").alias("rate_plan_code"), rtrim_null("charge_code").alias("charge_code"),
        F.col("relationship_code").alias("kept_code"), F.col("last_mod_date").alias("kept_since"),
    )
    links = None
    for night in nights:
        at = ts_lit(night)
        # The row as it stood after that night: later closings hadn't happened yet.
        closed_later = (F.col("expired") == "Y") & (F.col("end_date") > at)
        then = plans.where(F.col("inserted_at") <= at).where((F.col("expired") == "N") | closed_later)
        features = rated_feature.where(is_effective("effective_date", "expiration_date", night)).groupBy(
            rtrim_null("soc").alias("rate_plan_code"), rtrim_null("feature_code").alias("charge_code")
        ).agg(latest_end("expiration_date").alias("staged_end"))
        code = (
            F.when(F.col("charge_code") == PLAN_PRICE_FEATURE, "$").when(F.col("charge_code") == CUSTOM_CALL_FEATURE, "-")
            .when(F.col("kept_since") < at, F.col("kept_code")).otherwise("I")
        )
        staged = features.join(charges.select("charge_code").distinct(), "charge_code").join(
            by_hand, ["rate_plan_code", "charge_code"], "left"
        ).select("rate_plan_code", "charge_code", code.alias("staged_code"), "staged_end")
        staged = cut_lineage(staged.join(then.select("rate_plan_id", "rate_plan_code"), "rate_plan_code").drop("rate_plan_code"))
        fresh = staged.where(F.col("staged_code") != "X")
        if links is not None:
            open_ = is_open("end_date", night)
            running = plans.where((F.col("start_date") <= at) & open_).select("rate_plan_id", F.lit(True).alias("running"))
            judged = links.join(staged, key, "left").join(running, "rate_plan_id", "left")
            same = F.coalesce(F.col("staged_code") == F.col("relationship_code"), F.lit(False))
            ends = F.when(open_ & F.col("running") & ~same, at).otherwise(F.col("end_date"))
            links = cut_lineage(judged.select(*links.columns[:-1], ends.alias("end_date")))
            fresh = fresh.join(links.where(open_), key, "left_anti")
        opened = fresh.select(*key, F.col("staged_code").alias("relationship_code"), at.alias("start_date"), F.col("staged_end").alias("end_date"))
        links = opened if links is None else links.unionByName(opened)
    return links
