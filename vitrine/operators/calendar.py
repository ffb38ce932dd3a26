"""Calendar operators: date spine, calendar dimension and daily order series.

The calendar is bounded by its date span (one row per day), never by data
volume, so joining it to facts as a broadcast side is safe at any scale.
Holidays and event intervals are inputs, not a built-in rule library.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import calendar as cal

CALENDAR_START = "2016-09-04"
CALENDAR_END = "2018-10-17"

# Major events flagged in the calendar: a football World Cup and an election day.
MAJOR_EVENTS: tuple[tuple[str, str], ...] = (
    ("2018-06-14", "2018-07-15"),
    ("2018-10-07", "2018-10-07"),
)

CALENDAR_COLUMNS = (
    "purchase_date", "weekday", "month", "is_holiday", "holiday_name", "is_carnival",
    "is_weekend", "is_friday", "season", "christmas_season", "is_major_event",
    "is_shopping_holiday", "day_of_month", "is_mid_month", "is_last_3_days",
    "is_day_24_non_december",
)

CALENDAR_FLAGS = (
    "is_holiday", "is_carnival", "is_weekend", "is_friday", "christmas_season",
    "is_major_event", "is_shopping_holiday", "is_mid_month", "is_last_3_days",
    "is_day_24_non_december",
)

SEASONS = ("Summer", "Autumn", "Winter", "Spring")

PAYDAY_FLAGS = ("is_first_3_days", "is_day_1", "is_mid_month", "is_last_3_days")


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
               name: str = "purchase_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(name))


def in_intervals(d: Column, intervals: tuple[tuple[str, str], ...]) -> Column:
    """1 when the date falls in any closed interval, else 0."""
    cond = F.lit(False)
    for lo, hi in intervals:
        cond = cond | d.between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))
    return cond.cast("int")


def holidays_by_date(holidays: DataFrame, start: str, end: str) -> DataFrame:
    """One row per holiday date inside [start, end]; repeated rows count once.

    The result is bounded by the number of days in the span.
    """
    return (holidays
            .where(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
            .groupBy(F.col("date").alias("purchase_date"))
            .agg(F.min("holiday_name").alias("holiday_name")))


def calendar_dimension(spark: SparkSession, holidays: DataFrame,
                       start: str = CALENDAR_START, end: str = CALENDAR_END,
                       events: tuple[tuple[str, str], ...] = MAJOR_EVENTS) -> DataFrame:
    """The daily calendar with holiday, season, event, shopping-day and payday flags."""
    spine = date_spine(spark, start, end)
    named = F.broadcast(holidays_by_date(holidays, start, end).withColumn("listed", F.lit(1)))
    d = F.col("purchase_date")
    month = F.month(d)
    wd = F.weekday(d)
    payday = cal.payday_flags(d)
    name = F.col("holiday_name")
    return (spine.join(named, "purchase_date", "left")
            .select(
                d,
                wd.alias("weekday"),
                month.alias("month"),
                F.coalesce("listed", F.lit(0)).alias("is_holiday"),
                name,
                F.coalesce(F.lower(name).contains("carnival"), F.lit(False)).cast("int")
                .alias("is_carnival"),
                wd.isin(5, 6).cast("int").alias("is_weekend"),
                (wd == 4).cast("int").alias("is_friday"),
                cal.southern_season(month).alias("season"),
                (month == 12).cast("int").alias("christmas_season"),
                in_intervals(d, events).alias("is_major_event"),
                cal.is_shopping_holiday(d).alias("is_shopping_holiday"),
                F.dayofmonth(d).alias("day_of_month"),
                payday["is_mid_month"].alias("is_mid_month"),
                payday["is_last_3_days"].alias("is_last_3_days"),
                payday["is_day_24_non_december"].alias("is_day_24_non_december"),
            ))


def attach_calendar(facts: DataFrame, calendar: DataFrame, on: str = "purchase_date",
                    columns: tuple[str, ...] | None = None) -> DataFrame:
    """Left-joins calendar features onto facts by date; unmatched facts keep NULLs.

    The calendar side is one row per day of its span, so it is broadcast.
    """
    cols = [c for c in (columns or CALENDAR_COLUMNS) if c != "purchase_date"]
    side = calendar.select(F.col("purchase_date").alias(on), *cols)
    return facts.join(F.broadcast(side), on, "left")


def daily_orders(orders: DataFrame, date_col: str = "purchase_date") -> DataFrame:
    """Orders per purchase date (days without orders are absent).

    Aggregating before joining anything keeps the join input at one row per day.
    """
    return (orders.groupBy(F.to_date("order_purchase_timestamp").alias(date_col))
            .agg(F.count(F.lit(1)).alias("daily_orders")))


DAILY_SUMMARY_COLUMNS = ("purchase_date", "daily_orders", "day_of_month", "weekday",
                         "is_last_3_days", "is_mid_month", "is_holiday", "is_weekend", "month")


def daily_summary(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders per purchase date with that date's calendar flags."""
    return attach_calendar(daily_orders(orders), calendar).select(*DAILY_SUMMARY_COLUMNS)


def flag_lift(daily: DataFrame, flags: dict[str, Column] | tuple[str, ...],
              value: str = "daily_orders", threshold_pct: float = 5.0) -> DataFrame:
    """Per flag: orders and days where it is 1, mean per day, and lift over all days.

    ``flags`` maps output names to 0/1 expressions (or names existing columns);
    NULL flags count as 0.  One unpivot and one grouped aggregation.
    """
    exprs = flags if isinstance(flags, dict) else {f: F.col(f) for f in flags}
    names = list(exprs)
    wide = daily.select(F.col(value).alias("v"),
                        *[F.coalesce(e, F.lit(0)).cast("int").alias(n) for n, e in exprs.items()])
    long = wide.unpivot(["v"], names, "flag", "on")
    on = F.col("on") == 1
    agg = long.groupBy("flag").agg(
        F.coalesce(F.sum(F.when(on, F.col("v"))), F.lit(0)).cast("bigint").alias("orders"),
        F.count_if(on).alias("days"),
        F.avg("v").alias("baseline"),
    )
    mean = F.when(F.col("days") > 0, F.col("orders") / F.col("days")).otherwise(F.lit(0.0))
    diff = F.col("mean_per_day") - F.col("baseline")
    pct = F.try_divide(100.0 * F.col("difference"), F.col("baseline"))
    return (agg.withColumn("mean_per_day", mean)
            .withColumn("difference", diff)
            .withColumn("pct_difference", pct)
            .withColumn("verdict", F.when(F.col("pct_difference") > threshold_pct, "higher")
                        .when(F.col("pct_difference") < -threshold_pct, "lower")
                        .otherwise("similar"))
            .select("flag", "orders", "days", "mean_per_day", "baseline", "difference",
                    "pct_difference", "verdict"))


def flag_coverage(calendar: DataFrame, flags: tuple[str, ...] = CALENDAR_FLAGS,
                  seasons: tuple[str, ...] = SEASONS) -> DataFrame:
    """Days flagged per calendar flag and per season, with their share of all days."""
    aggs = [F.coalesce(F.sum(F.col(f)), F.lit(0)).cast("bigint").alias(f) for f in flags]
    aggs += [F.count_if(F.col("season") == s).alias(f"season:{s}") for s in seasons]
    aggs.append(F.count(F.lit(1)).alias("_total"))
    wide = calendar.agg(*aggs)
    names = list(flags) + [f"season:{s}" for s in seasons]
    long = wide.unpivot(["_total"], names, "flag", "days")
    return long.select(
        "flag", F.col("days").cast("bigint").alias("days"),
        F.when(F.col("_total") > 0, 100.0 * F.col("days") / F.col("_total")).alias("pct"))


def season_flags(orders: DataFrame) -> DataFrame:
    d = F.to_date("order_purchase_timestamp")
    return orders.select(
        "order_id", d.alias("purchase_date"),
        cal.southern_season(F.month(d)).alias("season"),
        cal.is_back_to_school(d).alias("is_back_to_school"),
        (F.month(d) == 12).cast("int").alias("christmas_season"))


def payday_flags(orders: DataFrame) -> DataFrame:
    d = F.to_date("order_purchase_timestamp")
    flags = cal.payday_flags(d)
    return orders.select("order_id", d.alias("purchase_date"),
                         *[e.alias(n) for n, e in flags.items()])


def as_date(value: str) -> dt.date:
    return dt.date.fromisoformat(value)
