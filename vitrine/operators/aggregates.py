"""Aggregations over facts and over daily order series.

Grouped aggregations run with map-side partial aggregation.  Totals needed
for shares are one-row aggregates used as scalar subqueries (evaluated once,
no join).  Windows run only over daily series, whose length is bounded by the
calendar span, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.timestamps import floor_days_between


def time_span(df: DataFrame, ts: str, first: str = "first", last: str = "last") -> DataFrame:
    """Rows, first and last timestamp, floored days between them and years (1 decimal)."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.min(ts).alias(first), F.max(ts).alias(last))
    days = floor_days_between(first, last).cast("bigint")
    return (agg.withColumn("span_days", days)
            .withColumn("span_years", F.round(F.col("span_days") / 365.25, 1)))


def counts_by_period(df: DataFrame, ts: str) -> DataFrame:
    """Counts per year, month of year, day of month and weekday (Monday 0) in one pass."""
    d = F.to_date(ts)
    parts = F.array(
        F.struct(F.lit("year").alias("period"), F.year(d).alias("value")),
        F.struct(F.lit("month").alias("period"), F.month(d).alias("value")),
        F.struct(F.lit("day_of_month").alias("period"), F.dayofmonth(d).alias("value")),
        F.struct(F.lit("weekday").alias("period"), F.weekday(d).alias("value")),
    )
    return (df.where(d.isNotNull()).select(F.explode(parts).alias("p"))
            .groupBy(F.col("p.period").alias("period"), F.col("p.value").cast("int").alias("value"))
            .agg(F.count(F.lit(1)).alias("orders")))


def value_share(df: DataFrame, col: str, count_name: str, decimals: int = 2) -> DataFrame:
    """Rows per value and their share of all rows, in percent (rounded half up)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select(col, count_name,
                         F.round(100.0 * F.col(count_name) / total, decimals).alias("pct"))


def top_values(df: DataFrame, col: str, count_name: str, k: int = 10,
               dropna: bool = True) -> DataFrame:
    """The ``k`` most frequent values, ties broken by the value ascending."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(col).asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col(count_name).desc(), F.col(col).asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col, count_name)


def delivery_kpis(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("delivery_days").alias("orders_with_delivery_days"),
        F.round(F.avg("delivery_days"), 1).alias("avg_delivery_days"),
        F.round(100.0 * F.avg("on_time_delivery"), 1).alias("on_time_pct"),
    )


def delivery_outcomes(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == "delivered").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count("delivery_days").alias("with_delivery_days"),
        F.count_if(F.col("on_time_delivery") == 1).alias("on_time"),
        F.count_if(F.col("on_time_delivery") == 0).alias("late"),
    )


def payment_summary(payments: DataFrame, value: str = "payment_value") -> DataFrame:
    return payments.agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col(value) <= 0).alias("non_positive"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.round(F.avg(value), 2).alias("avg_value"),
    )


def month_day_profile(orders: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Mean orders per day of month (1-31) over the months that have orders.

    Missing (month, day) cells count as 0, including days a month lacks.
    """
    d = F.to_date(ts)
    dated = orders.select(d.alias("d")).where(F.col("d").isNotNull())
    per_day = dated.groupBy(F.dayofmonth("d").alias("day_of_month")).agg(
        F.count(F.lit(1)).alias("total_orders"))
    months = dated.agg(F.count_distinct(F.trunc("d", "month"))).scalar()
    days = orders.sparkSession.range(1, 32).select(F.col("id").cast("int").alias("day_of_month"))
    return (days.join(per_day, "day_of_month", "left")
            .select("day_of_month", months.alias("months"),
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"))
            .withColumn("mean_orders", F.when(F.col("months") > 0,
                                              F.col("total_orders") / F.col("months"))))


def month_day_profile_from_days(days: DataFrame, date_col: str = "purchase_date",
                                value: str = "daily_orders") -> DataFrame:
    """``month_day_profile`` computed from a per-date series of order counts."""
    d = F.col(date_col)
    per_day = days.groupBy(F.dayofmonth(d).alias("day_of_month")).agg(
        F.sum(value).cast("bigint").alias("total_orders"))
    months = days.where(F.col(value) > 0).agg(F.count_distinct(F.trunc(d, "month"))).scalar()
    dom = days.sparkSession.range(1, 32).select(F.col("id").cast("int").alias("day_of_month"))
    return (dom.join(per_day, "day_of_month", "left")
            .select("day_of_month", months.alias("months"),
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"))
            .withColumn("mean_orders", F.when(F.col("months") > 0,
                                              F.col("total_orders") / F.col("months"))))


def daily_trend(daily_dense: DataFrame, date_col: str = "purchase_date",
                value: str = "daily_orders") -> DataFrame:
    """Day-over-day change, 7-day sample deviation and 30-day mean bands.

    ``daily_dense`` must hold one row per day of a bounded span (a calendar
    spine), so the ordered window covers days, never fact rows.
    """
    w = Window.orderBy(date_col)
    pos = F.row_number().over(w)
    prev = F.lag(value).over(w)
    v = F.col(value)
    return (daily_dense
            .withColumn("_pos", pos)
            .withColumn("pct_change", F.when(prev != 0, v / prev - 1.0))
            .withColumn("volatility_7", F.when(F.col("_pos") >= 7, F.stddev_samp(v).over(
                w.rowsBetween(-6, 0))))
            .withColumn("mean_30", F.when(F.col("_pos") >= 30, F.avg(v).over(w.rowsBetween(-29, 0))))
            .withColumn("is_high", F.coalesce((v > 1.05 * F.col("mean_30")).cast("int"), F.lit(0)))
            .withColumn("is_low", F.coalesce((v < 0.95 * F.col("mean_30")).cast("int"), F.lit(0)))
            .drop("_pos"))


def focal_day_cells(daily: DataFrame) -> DataFrame:
    is24 = F.coalesce((F.col("day_of_month") == 24).cast("int"), F.lit(0))
    dec = F.coalesce((F.col("month") == 12).cast("int"), F.lit(0))
    return (daily.groupBy(is24.alias("is_day_24"), dec.alias("is_december"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg("daily_orders").alias("mean_daily_orders")))


def month_abbrev(month: Column) -> Column:
    """English three-letter month name."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMM")


def focal_day_by_month(daily: DataFrame) -> DataFrame:
    return (daily.where(F.col("day_of_month") == 24)
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("daily_orders").alias("mean_daily_orders"))
            .select("month", month_abbrev(F.col("month")).alias("month_name"), "days",
                    "mean_daily_orders"))


def focal_day_premium(daily: DataFrame) -> DataFrame:
    """December 24 against other months' 24th: premium, strength and advice flag."""
    d24 = daily.where(F.col("day_of_month") == 24)
    dec = F.col("month") == 12
    agg = d24.agg(
        F.avg(F.when(dec, F.col("daily_orders"))).alias("dec24_mean"),
        F.avg(F.when(~dec, F.col("daily_orders"))).alias("other24_mean"),
        F.count_if(dec).alias("_na"), F.count_if(~dec).alias("_nb"))
    a, b = F.col("dec24_mean"), F.col("other24_mean")
    return (agg.where((F.col("_na") > 0) & (F.col("_nb") > 0))
            .select("dec24_mean", "other24_mean",
                    (a - b).alias("difference"),
                    F.try_divide(100.0 * (a - b), b).alias("pct_difference"),
                    F.when(a > 1.5 * b, "strong").when(a > 1.2 * b, "moderate")
                    .otherwise("not_december_driven").alias("strength"),
                    (a > 1.3 * b).cast("int").alias("separate_feature")))


def box_statistics(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles (linear interpolation), IQR whiskers and outlier count per group.

    Spark's exact ``percentile`` keeps one counter per distinct value and
    aggregates partially before the shuffle; the per-group quartiles are one
    row per group and join back as a broadcast side.
    """
    q = (df.groupBy(group)
         .agg(F.count(F.lit(1)).alias("days"),
              F.percentile(F.col(value).cast("double"), [0.25, 0.5, 0.75]).alias("_q")))
    q = q.select(group, "days", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    joined = df.select(group, value).join(F.broadcast(q), group)
    return (joined.groupBy(group, "days", "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(v >= lo, v)).cast("bigint").alias("lower_whisker"),
                 F.max(F.when(v <= hi, v)).cast("bigint").alias("upper_whisker"),
                 F.count_if((v < lo) | (v > hi)).alias("outliers")))
