"""Buyers: segments by recency, frequency and revenue, and distinct buyers of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.ranking import band_edges
from vitrine.plans.facts import FACT_ORDERS_SQL, fact_orders_frame
from vitrine.plans.loads import BatchedTable
from vitrine.sources.raw import read_raw
from vitrine.sources.store import TableStore


def buyer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of known shoppers with ``customer_unique_id``, the person behind the customer id."""
    people = read_raw(spark, source_dir, "shoppers").groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    return fact_orders_frame(spark, source_dir).select("order_id", "customer_id", "order_purchase_timestamp").join(people, "customer_id")


BUYER_SEGMENTS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
s AS (SELECT customer_id, min(customer_unique_id) AS buyer FROM shoppers GROUP BY customer_id),
r AS (SELECT order_id, sum(price) AS v FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
b AS (SELECT buyer AS customer_unique_id, max(order_purchase_timestamp) AS last_purchase, count(*) AS orders,
             round(coalesce(sum(v), 0), 2)::DOUBLE AS revenue
      FROM f JOIN s ON f.customer_id = s.customer_id LEFT JOIN r ON f.order_id = r.order_id GROUP BY buyer)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // (SELECT count(*) FROM b))::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // (SELECT count(*) FROM b))::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // (SELECT count(*) FROM b))::INT AS revenue_score
FROM b
"""


def buyer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buyer's last purchase, orders and revenue, each scored from 1 to 5 against all buyers.

    A score is 1 plus the number of fifths of all buyers that have a smaller value, so
    equal values score alike.  The values at which scores change are found first; no
    task sorts all buyers.
    """
    revenue = read_raw(spark, source_dir, "order_lines").distinct().groupBy("order_id").agg(F.sum("price").alias("revenue"))
    buyers = buyer_orders(spark, source_dir).join(revenue, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"), F.count(F.lit(1)).alias("orders"),
        F.round(F.coalesce(F.sum("revenue"), F.lit(0.0)), 2).alias("revenue"))
    buyers, _ = TableStore.for_source(spark, source_dir).publish("buyers", buyers)
    for column, score in (("last_purchase", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        edges = band_edges(buyers, column, 5)
        buyers = buyers.withColumn(score, F.lit(1) + sum(((F.col(column) >= F.lit(e)).cast("int") for e in edges), F.lit(0)))
    return buyers


SUMMARY_COLUMNS = ["month", "orders", "buyers"]

BUYERS_ANY_PERIOD_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
o AS (SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_unique_id AS buyer
      FROM f JOIN shoppers s ON f.customer_id = s.customer_id),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM o)
SELECT a.month AS first_month, b.month AS last_month, count(o.buyer) AS orders, count(DISTINCT o.buyer) AS buyers
FROM m a JOIN m b ON a.month <= b.month LEFT JOIN o ON o.month BETWEEN a.month AND b.month GROUP BY 1, 2
"""


def month_summaries(orders: DataFrame) -> DataFrame:
    """Orders of each purchase month with a small sketch of their buyers, which can be united with others."""
    month = F.to_date(F.trunc(F.to_date("order_purchase_timestamp"), "month"))
    return orders.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_unique_id", 14).alias("buyers"))


def buyers_by_period(summaries: DataFrame) -> DataFrame:
    """Orders and estimated distinct buyers of every span of whole months, from summaries alone.

    A month may have several summaries, such as one for each load.
    """
    months = summaries.groupBy("month").agg(F.sum("orders").alias("orders"), F.hll_union_agg("buyers").alias("buyers"))
    span = F.sequence(F.min("month").over(Window.partitionBy()), F.max("month").over(Window.partitionBy()), F.expr("INTERVAL 1 MONTH"))
    placed = months.withColumn("all", span)  # one row for each month
    spans = (placed.withColumn("first_month", F.explode(F.filter("all", lambda m: m <= F.col("month"))))
             .withColumn("last_month", F.explode(F.filter("all", lambda m: m >= F.col("month"))))
             .groupBy("first_month", "last_month").agg(F.sum("orders").alias("orders"), F.hll_union_agg("buyers").alias("buyers")))
    empty = (placed.select("all").limit(1).withColumn("first_month", F.explode("all"))
             .select("first_month", F.explode(F.filter("all", lambda m: m >= F.col("first_month"))).alias("last_month")))
    return empty.join(spans, ["first_month", "last_month"], "left").select(
        "first_month", "last_month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).cast("bigint").alias("buyers_approx"))


def buyers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers of every span of months, answered from stored monthly summaries.

    Each month's orders are reduced to a count and a sketch of some kilobytes.  Later
    orders are added as another batch; earlier batches aren't read again.
    """
    path, commit = TableStore.for_source(spark, source_dir).begin("buyer_months")
    table = BatchedTable(spark, path, SUMMARY_COLUMNS)
    table.append(1, month_summaries(buyer_orders(spark, source_dir)))
    commit()
    return buyers_by_period(table.read())
