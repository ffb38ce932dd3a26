"""Calendar-effect study: does order volume per day move with paydays, month
ends, holidays and the 24th?

The study's base series is ``daily_summary``: fact orders counted per purchase
date (aggregated before anything joins), with that date's calendar flags.
Every later step works on one row per day, so its size is bounded by the
calendar span however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import calendar as calfn
from vitrine.operators import aggregates as agg
from vitrine.operators import calendar as calops
from vitrine.operators.cleaning import with_purchase_date
from vitrine.plans.facts import FACT_ORDERS_SQL, fact_orders_frame
from vitrine.sources.raw import read_raw
from vitrine.sources.store import TableStore

# DuckDB statement for the calendar dimension over the ``holiday_dates`` view.
CALENDAR_SQL = """
WITH spine AS (
  SELECT CAST(d AS DATE) AS purchase_date
  FROM generate_series(TIMESTAMP '2016-09-04', TIMESTAMP '2018-10-17', INTERVAL 1 DAY) t(d)
), h AS (SELECT date AS purchase_date, min(holiday_name) AS holiday_name FROM holiday_dates GROUP BY date)
SELECT s.purchase_date,
       (isodow(s.purchase_date) - 1)::INT AS weekday,
       month(s.purchase_date)::INT AS month,
       (h.holiday_name IS NOT NULL)::INT AS is_holiday,
       h.holiday_name,
       coalesce(contains(lower(h.holiday_name), 'carnival'), false)::INT AS is_carnival,
       (isodow(s.purchase_date) IN (6, 7))::INT AS is_weekend,
       (isodow(s.purchase_date) = 5)::INT AS is_friday,
       CASE WHEN month(s.purchase_date) IN (12, 1, 2) THEN 'Summer'
            WHEN month(s.purchase_date) IN (3, 4, 5) THEN 'Autumn'
            WHEN month(s.purchase_date) IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS season,
       (month(s.purchase_date) = 12)::INT AS christmas_season,
       (s.purchase_date BETWEEN DATE '2018-06-14' AND DATE '2018-07-15'
        OR s.purchase_date = DATE '2018-10-07')::INT AS is_major_event,
       ((month(s.purchase_date) = 11 AND isodow(s.purchase_date) = 5 AND day(s.purchase_date) BETWEEN 22 AND 28)
        OR (month(s.purchase_date) = 12 AND day(s.purchase_date) = 25)
        OR (month(s.purchase_date) IN (5, 8) AND isodow(s.purchase_date) = 7
            AND day(s.purchase_date) BETWEEN 8 AND 14))::INT AS is_shopping_holiday,
       day(s.purchase_date)::INT AS day_of_month,
       (day(s.purchase_date) BETWEEN 14 AND 16)::INT AS is_mid_month,
       (day(s.purchase_date) > day(last_day(s.purchase_date)) - 3)::INT AS is_last_3_days,
       (day(s.purchase_date) = 24 AND month(s.purchase_date) <> 12)::INT AS is_day_24_non_december
FROM spine s LEFT JOIN h ON s.purchase_date = h.purchase_date
"""

DAILY_SUMMARY_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), c AS ({CALENDAR_SQL}),
d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS daily_orders FROM f GROUP BY 1)
SELECT d.purchase_date, d.daily_orders, c.day_of_month, c.weekday, c.is_last_3_days, c.is_mid_month,
       c.is_holiday, c.is_weekend, c.month
FROM d LEFT JOIN c ON d.purchase_date = c.purchase_date
"""


def calendar_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return calops.calendar_dimension(spark, read_raw(spark, source_dir, "holiday_dates"))


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and writes the daily calendar dimension (dim_holidays)."""
    store = TableStore.for_source(spark, source_dir)
    table, _ = store.publish("dim_holidays", calendar_frame(spark, source_dir))
    return table


def flag_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days and share of days covered by each calendar flag and season."""
    return calops.flag_coverage(calendar_frame(spark, source_dir))


FLAG_COVERAGE_SQL = f"""
WITH c AS ({CALENDAR_SQL}), n AS (SELECT count(*) AS total FROM c),
l AS (
  UNPIVOT (SELECT is_holiday, is_carnival, is_weekend, is_friday, christmas_season, is_major_event,
                  is_shopping_holiday, is_mid_month, is_last_3_days, is_day_24_non_december FROM c)
  ON COLUMNS(*) INTO NAME flag VALUE v
), f AS (SELECT flag, sum(v)::BIGINT AS days FROM l GROUP BY flag
         UNION ALL SELECT 'season:' || s, (SELECT count(*) FROM c WHERE season = s)::BIGINT
         FROM (VALUES ('Summer'), ('Autumn'), ('Winter'), ('Spring')) t(s))
SELECT flag, days, 100.0 * days / total AS pct FROM f, n
"""


def order_calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar features attached to every fact order by purchase date."""
    orders = with_purchase_date(fact_orders_frame(spark, source_dir))
    feats = calops.attach_calendar(orders.select("order_id", "purchase_date"),
                                   calendar_frame(spark, source_dir))
    return feats.select("order_id", *calops.CALENDAR_COLUMNS)


ORDER_CALENDAR_FEATURES_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), c AS ({CALENDAR_SQL})
SELECT f.order_id, CAST(f.order_purchase_timestamp AS DATE) AS purchase_date,
       c.weekday, c.month, c.is_holiday, c.holiday_name, c.is_carnival, c.is_weekend, c.is_friday,
       c.season, c.christmas_season, c.is_major_event, c.is_shopping_holiday, c.day_of_month,
       c.is_mid_month, c.is_last_3_days, c.is_day_24_non_december
FROM f LEFT JOIN c ON CAST(f.order_purchase_timestamp AS DATE) = c.purchase_date
"""


def study_days_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The study's base: one row per purchase date with daily_orders, every
    calendar column of that date (NULL outside the calendar) and the payday
    flags computed from the date itself (``date_is_first_3_days`` ...)."""
    days = calops.attach_calendar(calops.daily_orders(fact_orders_frame(spark, source_dir)),
                                  calendar_frame(spark, source_dir))
    payday = calfn.payday_flags(F.col("purchase_date"))
    return days.withColumns({f"date_{k}": v for k, v in payday.items()})


def materialized_study_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """``study_days_frame`` written once to the shared folder and read back.

    Jobs that derive many results from the daily series read this small table
    instead of re-deriving it from the order facts for every result.
    """
    table, _ = TableStore.for_source(spark, source_dir).publish(
        "study_days", study_days_frame(spark, source_dir))
    return table


def daily_summary_frame(spark: SparkSession, source_dir: str,
                        days: DataFrame | None = None) -> DataFrame:
    base = days if days is not None else study_days_frame(spark, source_dir)
    return base.select(*calops.DAILY_SUMMARY_COLUMNS)


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase date with the date's calendar flags."""
    return daily_summary_frame(spark, source_dir)


def payday_flag_lift(spark: SparkSession, source_dir: str,
                     days: DataFrame | None = None) -> DataFrame:
    """Do payday-cycle days carry more orders per day than the all-days mean?"""
    base = days if days is not None else study_days_frame(spark, source_dir)
    return calops.flag_lift(base, {n: F.col(f"date_{n}") for n in calops.PAYDAY_FLAGS})


def _lift_sql(flag_exprs: dict[str, str], source: str) -> str:
    parts = []
    for name, expr in flag_exprs.items():
        parts.append(f"""SELECT '{name}' AS flag,
  coalesce(sum(daily_orders) FILTER (WHERE coalesce({expr}, 0) = 1), 0)::BIGINT AS orders,
  count(*) FILTER (WHERE coalesce({expr}, 0) = 1) AS days, avg(daily_orders) AS baseline FROM {source}""")
    union = "\nUNION ALL ".join(parts)
    return f"""
SELECT flag, orders, days, mean_per_day, baseline, mean_per_day - baseline AS difference,
       100.0 * (mean_per_day - baseline) / baseline AS pct_difference,
       CASE WHEN 100.0 * (mean_per_day - baseline) / baseline > 5 THEN 'higher'
            WHEN 100.0 * (mean_per_day - baseline) / baseline < -5 THEN 'lower' ELSE 'similar' END AS verdict
FROM (SELECT *, CASE WHEN days > 0 THEN orders / days ELSE 0.0 END AS mean_per_day FROM ({union}))
"""


PAYDAY_FLAG_LIFT_SQL = f"""
WITH ds AS ({DAILY_SUMMARY_SQL})
{_lift_sql({
    "is_first_3_days": "(day(purchase_date) <= 3)::INT",
    "is_day_1": "(day(purchase_date) = 1)::INT",
    "is_mid_month": "(day(purchase_date) BETWEEN 14 AND 16)::INT",
    "is_last_3_days": "(day(purchase_date) > day(last_day(purchase_date)) - 3)::INT",
}, "ds")}
"""


def calendar_flag_lift(spark: SparkSession, source_dir: str,
                       days: DataFrame | None = None) -> DataFrame:
    """Mean orders per day on days carrying each calendar flag against all days."""
    base = days if days is not None else study_days_frame(spark, source_dir)
    return calops.flag_lift(base, calops.CALENDAR_FLAGS)


CALENDAR_FLAG_LIFT_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), c AS ({CALENDAR_SQL}),
d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS daily_orders FROM f GROUP BY 1),
ds AS (SELECT d.daily_orders, c.* EXCLUDE (purchase_date) FROM d LEFT JOIN c ON d.purchase_date = c.purchase_date)
{_lift_sql({f: f for f in calops.CALENDAR_FLAGS}, "ds")}
"""


def month_day_profile(spark: SparkSession, source_dir: str,
                      days: DataFrame | None = None) -> DataFrame:
    """Average orders per day of month across months with orders, zero-filled."""
    if days is None:
        return agg.month_day_profile(fact_orders_frame(spark, source_dir))
    return agg.month_day_profile_from_days(days)


MONTH_DAY_PROFILE_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS x FROM f),
m AS (SELECT count(DISTINCT date_trunc('month', x)) AS months FROM d),
t AS (SELECT day(x) AS dom, count(*) AS n FROM d GROUP BY 1)
SELECT g.dom::INT AS day_of_month, m.months, coalesce(t.n, 0)::BIGINT AS total_orders,
       CASE WHEN m.months > 0 THEN coalesce(t.n, 0) / m.months END AS mean_orders
FROM range(1, 32) g(dom) CROSS JOIN m LEFT JOIN t ON t.dom = g.dom
"""


def daily_orders_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders over the calendar span with change, volatility and 30-day bands."""
    daily = calops.daily_orders(fact_orders_frame(spark, source_dir))
    spine = calops.date_spine(spark)
    dense = (spine.join(daily, "purchase_date", "left")
             .select("purchase_date",
                     F.coalesce("daily_orders", F.lit(0)).cast("bigint").alias("daily_orders")))
    return agg.daily_trend(dense).select("purchase_date", "daily_orders", "pct_change",
                                         "volatility_7", "mean_30", "is_high", "is_low")


DAILY_ORDERS_TREND_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
spine AS (SELECT CAST(d AS DATE) AS purchase_date
          FROM generate_series(TIMESTAMP '2016-09-04', TIMESTAMP '2018-10-17', INTERVAL 1 DAY) t(d)),
d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS n FROM f GROUP BY 1),
x AS (SELECT s.purchase_date, coalesce(d.n, 0)::BIGINT AS daily_orders,
             row_number() OVER w AS pos, lag(coalesce(d.n, 0)) OVER w AS prev,
             stddev_samp(coalesce(d.n, 0)) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sd7,
             avg(coalesce(d.n, 0)) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS m30
      FROM spine s LEFT JOIN d ON s.purchase_date = d.purchase_date
      WINDOW w AS (ORDER BY s.purchase_date))
SELECT purchase_date, daily_orders,
       CASE WHEN prev <> 0 THEN daily_orders / prev - 1 END AS pct_change,
       CASE WHEN pos >= 7 THEN sd7 END AS volatility_7,
       CASE WHEN pos >= 30 THEN m30 END AS mean_30,
       CASE WHEN pos >= 30 AND daily_orders > 1.05 * m30 THEN 1 ELSE 0 END AS is_high,
       CASE WHEN pos >= 30 AND daily_orders < 0.95 * m30 THEN 1 ELSE 0 END AS is_low
FROM x
"""


def focal_day_cells(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Daily order statistics for the 24th versus other days, December versus not."""
    return agg.focal_day_cells(daily_summary_frame(spark, source_dir, days))


FOCAL_DAY_CELLS_SQL = f"""
WITH ds AS ({DAILY_SUMMARY_SQL})
SELECT coalesce((day_of_month = 24)::INT, 0) AS is_day_24, coalesce((month = 12)::INT, 0) AS is_december,
       count(*) AS days, avg(daily_orders) AS mean_daily_orders
FROM ds GROUP BY 1, 2
"""


def focal_day_by_month(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Daily orders on the 24th of each month of the year, pooled across years."""
    return agg.focal_day_by_month(daily_summary_frame(spark, source_dir, days))


FOCAL_DAY_BY_MONTH_SQL = f"""
WITH ds AS ({DAILY_SUMMARY_SQL})
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name, count(*) AS days,
       avg(daily_orders) AS mean_daily_orders
FROM ds WHERE day_of_month = 24 GROUP BY month
"""


def focal_day_premium(spark: SparkSession, source_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Christmas Eve premium over other months' 24th, with strength and advice."""
    return agg.focal_day_premium(daily_summary_frame(spark, source_dir, days))


FOCAL_DAY_PREMIUM_SQL = f"""
WITH ds AS ({DAILY_SUMMARY_SQL}),
a AS (SELECT avg(daily_orders) FILTER (WHERE month = 12) AS a, avg(daily_orders) FILTER (WHERE month <> 12) AS b,
             count(*) FILTER (WHERE month = 12) AS na, count(*) FILTER (WHERE month <> 12) AS nb
      FROM ds WHERE day_of_month = 24)
SELECT a AS dec24_mean, b AS other24_mean, a - b AS difference, 100.0 * (a - b) / b AS pct_difference,
       CASE WHEN a > 1.5 * b THEN 'strong' WHEN a > 1.2 * b THEN 'moderate' ELSE 'not_december_driven' END
         AS strength,
       (a > 1.3 * b)::INT AS separate_feature
FROM a WHERE na > 0 AND nb > 0
"""


def focal_group(daily: DataFrame) -> DataFrame:
    dom, month = F.col("day_of_month"), F.col("month")
    grp = (F.when((month == 12) & (dom == 24), "dec_24")
           .when(dom == 24, "other_24")
           .when(month == 12, "december_other")
           .otherwise("other"))
    return daily.withColumn("grp", grp)


def daily_orders_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of daily orders for the 24th and other days, in and out of December."""
    daily = focal_group(daily_summary_frame(spark, source_dir))
    return agg.box_statistics(daily, "grp", "daily_orders").select(
        "grp", "days", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


DAILY_ORDERS_BOX_STATS_SQL = f"""
WITH ds AS ({DAILY_SUMMARY_SQL}),
g AS (SELECT daily_orders AS v,
             CASE WHEN month = 12 AND day_of_month = 24 THEN 'dec_24' WHEN day_of_month = 24 THEN 'other_24'
                  WHEN month = 12 THEN 'december_other' ELSE 'other' END AS grp FROM ds),
q AS (SELECT grp, count(*) AS days, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM g GROUP BY grp)
SELECT q.grp, q.days, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1))::BIGINT AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1))::BIGINT AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM g JOIN q USING (grp) GROUP BY q.grp, q.days, q.q1, q.median, q.q3
"""
