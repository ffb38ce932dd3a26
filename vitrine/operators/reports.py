"""Long-format reports: many small results stacked under one schema.

A report row is (section, item, metric, value): numeric results are unpivoted
so that reports of different shapes stack with ``unionByName``; text results
travel in ``item`` or as a metric with a NULL value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "section STRING, item STRING, metric STRING, value DOUBLE"


def as_report(df: DataFrame, section: str, item: Column | str | None,
              metrics: list[str]) -> DataFrame:
    """Unpivots ``metrics`` of ``df`` into report rows keyed by ``item``."""
    item_col = F.lit(None).cast("string") if item is None else (
        F.col(item) if isinstance(item, str) else item)
    wide = df.select(item_col.cast("string").alias("item"),
                     *[F.col(m).cast("double").alias(m) for m in metrics])
    long = wide.unpivot(["item"], metrics, "metric", "value")
    return long.select(F.lit(section).alias("section"), "item", "metric", "value")


def stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)
