"""Sales figures for dashboards: all subtotals at once, and days on which demand changed its level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.facts import FACT_ORDERS_SQL, fact_orders_frame
from vitrine.plans.shipping import one_per_key
from vitrine.sources.raw import read_raw
from vitrine.sources.store import TableStore

SALES_CUBE_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
s AS (SELECT customer_id, min(upper(trim(customer_state))) AS state, min(customer_unique_id) AS buyer FROM shoppers GROUP BY customer_id),
x AS (SELECT date_trunc('month', f.order_purchase_timestamp)::DATE AS month, coalesce(s.state, 'unknown') AS state,
             coalesce(p.product_category_name, 'unknown') AS category, l.order_id, s.buyer, l.price, l.freight_value, f.on_time_delivery
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN f ON l.order_id = f.order_id
      LEFT JOIN s ON f.customer_id = s.customer_id LEFT JOIN catalog_products p ON l.product_id = p.product_id)
SELECT month, state, category, count(DISTINCT order_id) AS orders, count(DISTINCT buyer) AS buyers, count(*) AS items,
       sum(price) AS revenue, coalesce(sum(freight_value), 0) AS freight,
       100.0 * count(DISTINCT order_id) FILTER (on_time_delivery = 1)
           / nullif(count(DISTINCT order_id) FILTER (on_time_delivery IS NOT NULL), 0) AS on_time_pct
FROM x GROUP BY CUBE (month, state, category)
"""


def sold_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of loaded orders, repeats counted once: order, product category, price and freight, and the order's own columns."""
    products = read_raw(spark, source_dir, "catalog_products").select("product_id", F.col("product_category_name").alias("category"))
    return (read_raw(spark, source_dir, "order_lines").distinct().join(fact_orders_frame(spark, source_dir), "order_id")
            .join(products, "product_id", "left").withColumn("category", F.coalesce("category", F.lit("unknown"))))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales figures of every purchase month, customer state and product category, and of all subtotals.

    A NULL month, state or category stands for all of them.  An order has one month and
    state but may have several categories, so orders are counted per category and once
    more over all.  Both are summed to one row a combination before subtotals are formed;
    only distinct buyers need to be counted anew for each.
    """
    people = one_per_key(read_raw(spark, source_dir, "shoppers"), "customer_id",
                         F.upper(F.trim("customer_state")).alias("state"), F.col("customer_unique_id").alias("buyer"))
    per_category = (sold_lines(spark, source_dir).groupBy("order_id", "category").agg(
        F.any_value("customer_id").alias("customer_id"), F.any_value(F.to_date("order_purchase_timestamp")).alias("bought"),
        F.any_value("on_time_delivery").alias("on_time"), F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"))
        .join(people, "customer_id", "left")
        .withColumns({"month": F.to_date(F.trunc("bought", "month")), "state": F.coalesce("state", F.lit("unknown"))}))
    per_category, _ = TableStore.for_source(spark, source_dir).publish("category_orders", per_category)
    sums = ["items", "revenue", "freight", "orders", "on_time", "timed"]
    added = lambda df: [F.sum(c).alias(c) for c in df]
    counted = lambda df: df.withColumns({"orders": F.lit(1), "timed": F.col("on_time").isNotNull().cast("int")})
    per_order = per_category.groupBy("order_id", "month", "state").agg(
        F.any_value("on_time").alias("on_time"), *added(["items", "revenue", "freight"]))
    narrow = counted(per_category).groupBy("month", "state", "category").agg(*added(sums))
    wide = counted(per_order).groupBy("month", "state").agg(*added(sums))
    by_category = narrow.groupingSets([["month", "state", "category"], ["month", "category"], ["state", "category"], ["category"]],
                                      "month", "state", "category").agg(*added(sums))
    over_all = wide.cube("month", "state").agg(*added(sums)).withColumn("category", F.lit(None).cast("string"))
    figures = by_category.unionByName(over_all)
    keys = ["month", "state", "category"]
    buyers = (per_category.where("buyer IS NOT NULL").select(*keys, "buyer").distinct()
              .cube(*keys).agg(F.count_distinct("buyer").alias("buyers")).withColumnsRenamed({k: f"b_{k}" for k in keys}))
    same = [figures[k].eqNullSafe(buyers[f"b_{k}"]) for k in keys]
    return figures.join(buyers, same, "left").select(
        *keys, "orders", F.coalesce("buyers", F.lit(0)).alias("buyers"), "items", "revenue", "freight",
        F.try_divide(100.0 * F.col("on_time"), F.col("timed")).alias("on_time_pct"))


def level_segments(counts: np.ndarray) -> list[tuple[int, int]]:
    """The cheapest cut of a daily series into segments of one level: (first, last) positions.

    A segment of L days with N orders costs 3 ln(n) - 2 N ln(N / L), n being the length
    of the series.  Ties go to fewer segments, then to the earlier next start.
    """
    n = len(counts)
    upto = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost, parts, after = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        total, days = upto[i + 1:] - upto[i], np.arange(1, n - i + 1)
        level = np.log(np.where(total > 0, total, 1) / days)
        sums = 3 * math.log(n) - 2 * total * np.where(total > 0, level, 0) + cost[i + 1:]
        cheapest = np.flatnonzero(sums <= sums.min() + 1e-9 * (1 + abs(sums.min())))
        best = cheapest[np.argmin(parts[i + 1:][cheapest])]
        cost[i], parts[i], after[i] = sums[best], parts[i + 1 + best] + 1, i + 1 + best
    out, i = [], 0
    while i < n:
        out.append((i, after[i] - 1))
        i = after[i]
    return out


def category_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of days on which each category's daily orders kept one level.

    Orders are counted per category and day by Spark; a category's series, one number for
    each day of the whole period, is then cut by dynamic programming in one task.
    """
    daily = (sold_lines(spark, source_dir).select("category", F.to_date("order_purchase_timestamp").alias("day"), "order_id").distinct()
             .groupBy("category", "day").agg(F.count(F.lit(1)).alias("orders")))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = (last - first).days + 1 if first else 0

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        places = (pd.to_datetime(series["day"]) - pd.Timestamp(first)).dt.days
        counts[places] = series["orders"]
        day = lambda k: (pd.Timestamp(first) + pd.Timedelta(days=k)).date()
        rows = [(series["category"].iloc[0], day(int(a)), day(int(b)), int(counts[a:b + 1].sum()), float(counts[a:b + 1].mean()))
                for a, b in level_segments(counts)]
        return pd.DataFrame(rows, columns=["category", "start_day", "end_day", "orders", "mean_daily_orders"])

    return daily.groupBy("category").applyInPandas(
        cut, "category string, start_day date, end_day date, orders bigint, mean_daily_orders double")
