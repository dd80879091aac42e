"""Weather reports over tables of cities and collected service responses.

A response row is ``(city, status_code, body)`` with ``body`` the JSON text
the weather service returned.  Parsing is ``from_json`` on the JVM: a body
that does not parse, or has no weather entry, gives the failure text instead
of an error, so one bad row never stops the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILURE_TEXT = "Failed to retrieve weather information."

# Numbers are read as text so the sentence shows them as the body wrote them.
_TEXT_BODY = "struct<weather: array<struct<description: string>>, main: struct<temp: string, humidity: string>>"
_TYPED_BODY = "struct<weather: array<struct<description: string>>, main: struct<temp: double, humidity: int>>"


def weather_requests(cities: DataFrame, base_url: str, api_key: str, city_col: str = "city") -> DataFrame:
    """One request URL per distinct city: ``<base>?q=<city>&appid=<key>``,
    the city form-encoded (a blank becomes ``+``)."""
    c = cities.select(F.col(city_col).alias("city")).distinct()
    return c.select(
        "city",
        F.concat(F.lit(base_url + "?q="), F.url_encode("city"), F.lit("&appid=" + api_key)).alias("url"),
    )


def _parsed(responses: DataFrame, schema: str) -> DataFrame:
    return responses.withColumn("_body", F.from_json("body", schema, {"mode": "PERMISSIVE"}))


def weather_observations(responses: DataFrame) -> DataFrame:
    """Description, temperature (kelvin) and humidity of each successful
    response with a parsable body and at least one weather entry."""
    p = _parsed(responses, _TYPED_BODY)
    first = F.get(F.col("_body.weather"), 0)
    ok = (F.col("status_code") == 200) & first.isNotNull()
    cols = [c for c in responses.columns if c not in ("status_code", "body")]
    return p.where(ok).select(
        *cols, first.getField("description").alias("description"),
        F.col("_body.main.temp").alias("temp_k"), F.col("_body.main.humidity").alias("humidity"),
    )


def weather_report(responses: DataFrame) -> DataFrame:
    """The report sentence for each response, or the failure text."""
    p = _parsed(responses, _TEXT_BODY)
    first = F.get(F.col("_body.weather"), 0)
    ok = (F.col("status_code") == 200) & first.isNotNull()
    sentence = F.concat(
        F.lit("Weather in "), F.col("city"), F.lit(": "), first.getField("description"),
        F.lit(", Temperature: "), F.col("_body.main.temp"), F.lit("K, Humidity: "),
        F.col("_body.main.humidity"), F.lit("%"),
    )
    cols = [c for c in responses.columns if c not in ("status_code", "body")]
    return p.select(*cols, F.when(ok, F.coalesce(sentence, F.lit(FAILURE_TEXT))).otherwise(F.lit(FAILURE_TEXT))
                    .alias("report"))
