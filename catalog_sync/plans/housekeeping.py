"""Log retention and the offer-parameter mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_sync.functions.columns import trim_null
from catalog_sync.session import ts_lit

RETENTION_DAYS = 14


LOG_DAY = "log_day"  # partition column of the process log: the calendar day of its timestamp


def with_log_day(log: DataFrame, column: str = "server_start_date") -> DataFrame:
    """The log with its partition column, the calendar day of ``column``."""
    return log.withColumn(LOG_DAY, F.to_date(F.col(column)))


def purge_log(log: DataFrame, as_of, days: int = RETENTION_DAYS, column: str = "server_start_date") -> DataFrame:
    """The log without rows dated before the calendar day ``days`` days
    before the day of ``as_of``.  Rows on that day or later, later than
    ``as_of`` or with no date stay.

    On a log stored by day (with :data:`LOG_DAY`) the test is on the
    partition column, so the scan skips the purged days' files; otherwise
    it compares the raw timestamp with the cutoff instant.  Both keep the
    same rows.
    """
    cutoff_day = F.date_sub(F.to_date(ts_lit(as_of)), days)
    if LOG_DAY in log.columns:
        return log.where(F.col(LOG_DAY).isNull() | (F.col(LOG_DAY) >= cutoff_day))
    cutoff = F.to_timestamp_ntz(cutoff_day.cast("string"))
    return log.where(F.col(column).isNull() | (F.col(column) >= cutoff))


def offer_params(params: DataFrame) -> DataFrame:
    """Mirror of the offer-parameter source: every row kept (no filter, no
    deduplication), text trimmed on both sides (all-blank becomes NULL)
    except ``populate_level``, which is copied as stored."""
    trimmed = ["soc_cd", "item_cd", "param_name", "description", "param_category", "param_type"]
    return params.select(
        *[trim_null(c).alias(c) for c in trimmed[:4]], F.col("populate_level"),
        *[trim_null(c).alias(c) for c in trimmed[4:]],
    )
