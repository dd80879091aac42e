"""Scans of the billing extracts and of catalog tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOURCE_TABLES = (
    "ref_code",
    "soc",
    "soc_sub_market",
    "rated_feature",
    "pp_rc_rate",
    "feature",
    "soc_relation",
    "soc_eligibility",
    "ctn_inv",
    "npa_nxx_lr",
    "dealer_profile",
    "user_alt_system",
)


def read_source(spark: SparkSession, location: str, schema: StructType | None = None) -> DataFrame:
    """Scan one Parquet table.  With ``schema`` the files are read under it
    (no inference, missing columns become NULL)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(location)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Scan a remote table over JDBC, split into ``partitions`` parallel range
    reads on ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=props,
    )


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def catalog_records(records: DataFrame, kind: str) -> DataFrame:
    """The records of one kind in a table that holds each kind in a struct column of its own."""
    return records.where(F.col(kind).isNotNull()).select(f"{kind}.*")


def files_digest(spark: SparkSession, folder: str) -> int | None:
    """A digest of the names, sizes and change times of the Parquet files
    under ``folder``.  It changes with the tables; no file is opened for it."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.parquet").load(folder)
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Lazily scan ``folder/<name>.parquet`` for each name."""
    return {n: read_source(spark, table_path(folder, n)) for n in names}
