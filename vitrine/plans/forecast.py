"""Daily order forecast from calendar and economic features.

A Spark ML pipeline (one-hot weekday and month, calendar flags, exchange and
interest rates, inflation, and the recent order level: mean daily orders over
the previous 7 and 28 days) fits a regularised linear regression on the
earlier days of the calendar span and forecasts each day one day ahead, from
rates dated before that day; the latest days are held out to measure accuracy.  Training rows are days, so
the model input is bounded by the span however many orders there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators import calendar as calops
from vitrine.operators import timeseries
from vitrine.plans.calendar_study import calendar_frame
from vitrine.plans.facts import fact_orders_frame
from vitrine.plans.indicators import read_payloads
from vitrine.sources.series import observations
from vitrine.sources.store import TableStore

FLAG_FEATURES = ("is_holiday", "is_weekend", "is_friday", "christmas_season", "is_major_event",
                 "is_shopping_holiday", "is_mid_month", "is_last_3_days", "is_day_24_non_december")
RATE_FEATURES = ("usd_brl_rate", "selic_target", "ipca_inflation")
HOLDOUT_SHARE = 0.2
LEVEL_WINDOWS = (7, 28)


def known_rates(spark: SparkSession, payloads: DataFrame) -> DataFrame:
    """For each day, the latest observation of every rate from before that day."""
    grid = timeseries.align_to_spine(spark, observations(payloads), list(RATE_FEATURES), calops.CALENDAR_START,
                                     calops.CALENDAR_END, date="date")
    before = Window.partitionBy("series").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = grid.withColumn("known", F.last("value", ignorenulls=True).over(before))
    return known.groupBy("date").pivot("series", list(RATE_FEATURES)).agg(F.first("known"))


def daily_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per calendar day: daily_orders (0 when none), calendar flags, and rates known the day before."""
    daily = calops.daily_orders(fact_orders_frame(spark, source_dir))
    cal = calendar_frame(spark, source_dir)
    ind = known_rates(spark, read_payloads(spark, source_dir)).withColumnRenamed("date", "purchase_date")
    dense = (cal.join(daily, "purchase_date", "left").join(F.broadcast(ind), "purchase_date", "left")
             .select("purchase_date", "weekday", "month", *FLAG_FEATURES, *RATE_FEATURES,
                     F.coalesce("daily_orders", F.lit(0)).cast("double").alias("daily_orders")))
    w = Window.orderBy("purchase_date")  # one row per day of the bounded span
    past = {f"recent_{n}": F.coalesce(F.avg("daily_orders").over(w.rowsBetween(-n, -1)), F.lit(0.0))
            for n in LEVEL_WINDOWS}
    return dense.withColumns(past)


def forecast_pipeline() -> Pipeline:
    onehot = OneHotEncoder(inputCols=["weekday", "month"], outputCols=["weekday_vec", "month_vec"],
                           dropLast=True, handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=[*[f"recent_{n}" for n in LEVEL_WINDOWS], "weekday_vec", "month_vec",
                   *FLAG_FEATURES, *RATE_FEATURES],
        outputCol="features", handleInvalid="keep")
    model = LinearRegression(featuresCol="features", labelCol="daily_orders",
                             predictionCol="predicted", regParam=0.1, elasticNetParam=0.0)
    return Pipeline(stages=[onehot, assemble, model])


def daily_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted against actual daily orders for every calendar day, split train/test.

    The last 20% of days form the held-out test period.
    """
    feats, _ = TableStore.for_source(spark, source_dir).publish(
        "forecast_features", daily_features(spark, source_dir).na.fill(0.0, list(RATE_FEATURES)))
    days = (calops.as_date(calops.CALENDAR_END) - calops.as_date(calops.CALENDAR_START)).days + 1
    cutoff = F.date_add(F.to_date(F.lit(calops.CALENDAR_START)), int(days * (1 - HOLDOUT_SHARE)))
    labelled = feats.withColumn("split", F.when(F.col("purchase_date") < cutoff, "train")
                                .otherwise("test"))
    model = forecast_pipeline().fit(labelled.where(F.col("split") == "train"))
    return (model.transform(labelled)
            .select("purchase_date", F.col("daily_orders").cast("bigint").alias("daily_orders"),
                    "predicted", "split"))
