"""Landed indicator payloads: JSON arrays of ``{"data": "dd/MM/yyyy", "valor": "<number>"}``.

Payloads are parsed with ``from_json`` and exploded on the executors; an
element becomes an observation only when its date is a real calendar date in
exactly ``dd/MM/yyyy`` and its value is a plain decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "array<struct<data:string,valor:string>>"
DATE_TEXT = r"^\d{2}/\d{2}/\d{4}$"
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def parse_day(text: Column) -> Column:
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "dd/MM/yyyy"))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def payload_elements(payloads: DataFrame) -> DataFrame:
    """One row per array element: (series, date, value, valid)."""
    elems = payloads.select(
        "series", F.explode(F.from_json("payload", PAYLOAD_SCHEMA)).alias("e"))
    date = parse_day(F.col("e.data"))
    value = parse_decimal(F.col("e.valor"))
    return elems.select("series", date.alias("date"), value.alias("value"),
                        (date.isNotNull() & value.isNotNull()).alias("valid"))


def valid_elements(payloads: DataFrame) -> DataFrame:
    """Valid elements, repeats across payloads kept."""
    return payload_elements(payloads).where("valid").drop("valid")


def observations(payloads: DataFrame) -> DataFrame:
    """One observation per (series, date); repeated dates average their values."""
    return (valid_elements(payloads).groupBy("series", "date")
            .agg(F.avg("value").alias("value")))


def invalid_count() -> Column:
    """Metric over ``payload_elements`` output: elements dropped as invalid."""
    return F.count_if(~F.col("valid"))
