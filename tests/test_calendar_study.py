"""Calendar dimension and daily-order reports, against independent DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from vitrine.plans import calendar_study as cs

CASES = [
    (cs.calendar_dimension, cs.CALENDAR_SQL),
    (cs.flag_coverage, cs.FLAG_COVERAGE_SQL),
    (cs.order_calendar_features, cs.ORDER_CALENDAR_FEATURES_SQL),
    (cs.daily_summary, cs.DAILY_SUMMARY_SQL),
    (cs.payday_flag_lift, cs.PAYDAY_FLAG_LIFT_SQL),
    (cs.calendar_flag_lift, cs.CALENDAR_FLAG_LIFT_SQL),
    (cs.month_day_profile, cs.MONTH_DAY_PROFILE_SQL),
    (cs.daily_orders_trend, cs.DAILY_ORDERS_TREND_SQL),
    (cs.focal_day_cells, cs.FOCAL_DAY_CELLS_SQL),
    (cs.focal_day_by_month, cs.FOCAL_DAY_BY_MONTH_SQL),
    (cs.focal_day_premium, cs.FOCAL_DAY_PREMIUM_SQL),
    (cs.daily_orders_box_stats, cs.DAILY_ORDERS_BOX_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def test_calendar_counts(spark, sf001):
    cal = cs.calendar_dimension(spark, sf001)
    from pyspark.sql import functions as F
    row = cal.agg(F.count("*").alias("n"), F.sum("is_weekend").alias("weekend"),
                  F.sum("is_friday").alias("friday"), F.sum("christmas_season").alias("dec"),
                  F.sum("is_major_event").alias("event"), F.sum("is_shopping_holiday").alias("shop"),
                  F.sum("is_mid_month").alias("mid"), F.sum("is_last_3_days").alias("last3")).first()
    assert (row.n, row.weekend, row.friday, row.dec, row.event, row.shop, row.mid, row.last3) == \
        (774, 221, 110, 62, 33, 8, 78, 75)


def test_last_three_days_leap_years(spark):
    from pyspark.sql import functions as F
    from vitrine.functions.calendar import payday_flags
    df = spark.createDataFrame([("2017-02-26",), ("2016-02-26",), ("2016-02-27",)], "d STRING")
    got = [r[0] for r in df.select(payday_flags(F.to_date("d"))["is_last_3_days"]).collect()]
    assert got == [1, 0, 1]
