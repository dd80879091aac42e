"""Code lookups carved out of the reference-code table.

``ref_code`` holds one row per (code set, catalog code, source code); it is
a fixed list of domain codes, so every lookup here is a few dozen rows and
the planner broadcasts it by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Lookups:
    """Named views over the reference-code table."""

    def __init__(self, ref_code: DataFrame):
        self.ref = ref_code

    def code_set(self, name: str) -> DataFrame:
        return self.ref.where(F.col("code_set") == name)

    def by_alt(self, name: str, out: str = "code") -> DataFrame:
        """(alt_code, ``out``): one catalog code per source code (the least
        when a source code is listed twice)."""
        return (
            self.code_set(name)
            .where(F.col("alt_code").isNotNull())
            .groupBy("alt_code")
            .agg(F.min("code").alias(out))
        )

    def markets(self) -> DataFrame:
        """(market_id, alt_market_code, credit_limit)."""
        return self.code_set("market").select(
            F.col("code").try_cast("long").alias("market_id"),
            F.col("alt_code").alias("alt_market_code"),
            F.col("amount").alias("credit_limit"),
        )

    def contracts(self) -> DataFrame:
        """(contract_length, contract_id): one contract per length."""
        return (
            self.code_set("contract")
            .where(F.col("int_value").isNotNull())
            .groupBy(F.col("int_value").alias("contract_length"))
            .agg(F.min(F.col("code").try_cast("long")).alias("contract_id"))
        )

    def package_types(self) -> DataFrame:
        """(alt_code, package_type_code, priority)."""
        return (
            self.code_set("package_type")
            .where(F.col("alt_code").isNotNull())
            .groupBy("alt_code")
            .agg(F.min_by(F.struct(F.col("code"), F.col("int_value")), F.col("code")).alias("_p"))
            .select("alt_code", F.col("_p.code").alias("package_type_code"), F.col("_p.int_value").alias("priority"))
        )

    def package_priorities(self) -> DataFrame:
        """(package_type_code, priority)."""
        return self.code_set("package_type").groupBy(F.col("code").alias("package_type_code")).agg(
            F.min("int_value").alias("priority")
        )

    def default_charge_types(self) -> DataFrame:
        """(alt_code, charge_type, num_occurrences) over default rows (flag Y)."""
        return (
            self.code_set("charge_type")
            .where((F.col("flag") == "Y") & F.col("alt_code").isNotNull())
            .groupBy("alt_code")
            .agg(F.min_by(F.struct(F.col("code"), F.col("int_value")), F.col("code")).alias("_c"))
            .select("alt_code", F.col("_c.code").alias("charge_type"), F.col("_c.int_value").alias("num_occurrences"))
        )

    def dealer_types(self) -> DataFrame:
        """(dealer_type, deposit_allow_ind)."""
        return self.code_set("dealer_type").groupBy(F.col("code").alias("dealer_type")).agg(
            F.max("flag").alias("deposit_allow_ind")
        )
