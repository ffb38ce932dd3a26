"""Ordered operators over daily series in long form ``(series, date, value)``.

Windows are always partitioned by series and ordered by date over a dense
daily spine, so one task holds one series of a bounded span.  "Next known
value" uses a descending running window rather than a frame running to the
end of the partition, which Spark would evaluate quadratically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _w(series: str, date: str, descending: bool = False):
    order = F.col(date).desc() if descending else F.col(date)
    return Window.partitionBy(series).orderBy(order)


def align_to_spine(spark: SparkSession, obs: DataFrame, series: list[str], start: str, end: str,
                   date: str = "date") -> DataFrame:
    """Every (series, day) of [start, end] with the observed value or NULL.

    Observations outside the span are ignored.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)),
                                                      F.to_date(F.lit(end)))).alias(date))
    grid = days.select(F.explode(F.array(*[F.lit(s) for s in series])).alias("series"), date)
    return grid.join(obs.select("series", date, "value"), ["series", date], "left")


def forward_fill(df: DataFrame, value: str = "value", series: str = "series",
                 date: str = "date") -> Column:
    """Last non-NULL value up to and including the row (a backward as-of join)."""
    w = _w(series, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.col(value), ignorenulls=True).over(w)


def backward_fill(value: str = "value", series: str = "series", date: str = "date") -> Column:
    """Next non-NULL value from the row on."""
    w = _w(series, date, descending=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.col(value), ignorenulls=True).over(w)


def interpolate_fill(df: DataFrame, value: str = "value", series: str = "series",
                     date: str = "date") -> DataFrame:
    """Interior gaps filled linearly in days, trailing gaps with the last value,
    leading gaps with the first value."""
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(date).alias("d"), F.col(value).alias("v")))
    fw = _w(series, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bw = _w(series, date, descending=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = (df.withColumn("_k", known)
              .withColumn("_prev", F.last("_k", ignorenulls=True).over(fw))
              .withColumn("_next", F.last("_k", ignorenulls=True).over(bw)))
    p, n = F.col("_prev"), F.col("_next")
    span = F.datediff(n["d"], p["d"])
    step = F.datediff(F.col(date), p["d"])
    interior = p["v"] + (n["v"] - p["v"]) * step / span
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(p.isNotNull() & n.isNotNull(), interior)
              .when(p.isNotNull(), p["v"])
              .otherwise(n["v"]))
    return staged.withColumn(value, filled).drop("_k", "_prev", "_next")


def pct_change(v: Column, w) -> Column:
    """v / previous - 1; NULL on the first row or when the previous value is 0."""
    return F.try_divide(v, F.lag(v).over(w)) - 1.0


def rolling_std(v: Column, w, n: int) -> Column:
    """Sample deviation over the row and n-1 before; NULL until n rows exist."""
    return F.when(F.row_number().over(w) >= n, F.stddev_samp(v).over(w.rowsBetween(-(n - 1), 0)))


def rolling_mean(v: Column, w, n: int) -> Column:
    return F.when(F.row_number().over(w) >= n, F.avg(v).over(w.rowsBetween(-(n - 1), 0)))


def band_flags(v: Column, mean: Column, pct: float = 0.05) -> tuple[Column, Column]:
    high = F.coalesce((v > (1 + pct) * mean).cast("int"), F.lit(0))
    low = F.coalesce((v < (1 - pct) * mean).cast("int"), F.lit(0))
    return high, low


def change_flag(v: Column, w) -> Column:
    """0 when equal to the previous row, else 1 (the first row counts as a change)."""
    return F.when(v == F.lag(v).over(w), 0).otherwise(1)


def date_continuity(dated: DataFrame, series: str = "series", date: str = "date") -> DataFrame:
    """Per series: observations, repeated dates, gaps over one day and the largest gap."""
    counts = dated.groupBy(series).agg(F.count(F.lit(1)).alias("observations"),
                                       F.count_distinct(date).alias("_distinct"))
    days = dated.select(series, date).distinct()
    step = F.datediff(F.col(date), F.lag(date).over(_w(series, date)))
    steps = days.withColumn("_step", step).groupBy(series).agg(
        F.count_if(F.col("_step") > 1).alias("gaps"),
        F.max("_step").cast("int").alias("max_gap_days"))
    return counts.join(steps, series).select(
        series, "observations", (F.col("observations") - F.col("_distinct")).alias("duplicate_dates"),
        "gaps", "max_gap_days")
