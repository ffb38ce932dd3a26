"""Sales jobs: revenue, sellers, payments, returning buyers and categories bought together.

Order lines are the largest fact.  They are reduced to one row per
(order, product) before any join, joined to products for the category
(shuffled on product id; AQE splits the partitions of best-selling
products), then to fact orders for the purchase month, and only then
grouped per (month, category).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.plans.dimensions import CATEGORY_DIMENSION_SQL, category_frame, product_frame, review_frame
from vitrine.plans.facts import FACT_ORDERS_SQL, fact_orders_frame
from vitrine.sources.raw import read_raw, read_raw_ordered

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name
      FROM catalog_products),
c AS ({CATEGORY_DIMENSION_SQL}),
j AS (SELECT date_trunc('month', f.order_purchase_timestamp)::DATE AS month, p.product_category_name,
             l.order_id, l.price, l.freight_value
      FROM l JOIN f ON l.order_id = f.order_id JOIN p ON l.product_id = p.product_id)
SELECT j.month, j.product_category_name, c.product_category_name_english,
       count(DISTINCT j.order_id) AS orders, count(*) AS items, sum(j.price) AS revenue,
       sum(j.freight_value) AS freight
FROM j LEFT JOIN c ON j.product_category_name = c.product_category_name
GROUP BY 1, 2, 3
"""


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items, revenue and freight per purchase month and product category.

    Lines count once per exact repeat; lines of orders that are not fact
    orders, or of unknown products, are left out.  NULL categories report as
    'unknown'; the English name comes from the patched category lookup.
    """
    lines = (read_raw(spark, source_dir, "order_lines").distinct()
             .groupBy("order_id", "product_id")
             .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
                  F.sum("freight_value").alias("freight")))
    products = product_frame(spark, source_dir).select("product_id", "product_category_name")
    orders = fact_orders_frame(spark, source_dir).select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
    per_order = (lines.join(products, "product_id").join(orders, "order_id")
                 .groupBy("month", "product_category_name", "order_id")
                 .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"),
                      F.sum("freight").alias("freight")))
    per_month = per_order.groupBy("month", "product_category_name").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"))
    names = category_frame(spark, source_dir)
    return (per_month.join(names, "product_category_name", "left")
            .select("month", "product_category_name", "product_category_name_english",
                    "orders", "items", "revenue", "freight"))


def seller_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers ranked by revenue within their state, with the on-time share of their orders.

    Lines are reduced to one row per (seller, order) before orders join in, and the
    ranking runs over one row per seller.  States are compared trimmed and in upper
    case; sellers that the seller table lacks are ranked among themselves.
    """
    lines = read_raw(spark, source_dir, "order_lines").distinct()
    per_order = lines.groupBy("seller_id", "order_id").agg(F.sum("price").alias("price"))
    orders = fact_orders_frame(spark, source_dir).select("order_id", "on_time_delivery")
    per_seller = per_order.join(orders, "order_id").groupBy("seller_id").agg(
        F.count("order_id").alias("orders"), F.round(F.sum("price"), 2).alias("revenue"),
        (100.0 * F.avg("on_time_delivery")).alias("on_time_pct"))
    states = read_raw(spark, source_dir, "merchants").groupBy("seller_id").agg(
        F.min(F.upper(F.trim("seller_state"))).alias("seller_state"))
    best_first = Window.partitionBy("seller_state").orderBy(F.desc("revenue"), "seller_id")
    return (per_seller.join(states, "seller_id", "left").withColumn("state_rank", F.row_number().over(best_first))
            .select("seller_state", "state_rank", "seller_id", "orders", "revenue", "on_time_pct"))


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, value and mean installments per purchase month and payment type.

    An order paid in several ways counts under each; exact repeats count once.
    """
    payments = read_raw(spark, source_dir, "order_payments").distinct()
    per_order = payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("value"), F.sum("payment_installments").alias("installments"),
        F.count("payment_installments").alias("payments"))
    orders = fact_orders_frame(spark, source_dir).select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month"))
    return per_order.join(orders, "order_id").groupBy("purchase_month", "payment_type").agg(
        F.count("order_id").alias("orders"), F.sum("value").alias("value"),
        (F.sum("installments") / F.sum("payments")).alias("mean_installments"))


def review_score_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and mean score of orders delivered early, on time, up to a week late, or later."""
    reviews = review_frame(read_raw_ordered(spark, source_dir, "order_reviews")).where("review_score BETWEEN 1 AND 5")
    late = F.col("delivery_vs_estimate")
    bucket = F.when(late < 0, "early").when(late == 0, "on_time").when(late <= 7, "late_1_7").otherwise("late_over_7")
    orders = fact_orders_frame(spark, source_dir).where(late.isNotNull()).select("order_id", bucket.alias("bucket"))
    scores = reviews.select("order_id", "review_score").join(orders, "order_id").groupBy("bucket").agg(
        F.count("*").alias("reviews"), F.avg("review_score").alias("mean_score"))
    buckets = spark.createDataFrame([("early",), ("on_time",), ("late_1_7",), ("late_over_7",)], "bucket STRING")
    return buckets.join(scores, "bucket", "left").select("bucket", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"), "mean_score")


PAYMENT_RECONCILIATION_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
i AS (SELECT order_id, round(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0), 2) AS v
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
p AS (SELECT order_id, round(coalesce(sum(payment_value), 0), 2) AS v
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
k AS (SELECT order_id FROM f UNION SELECT order_id FROM i UNION SELECT order_id FROM p)
SELECT k.order_id, i.v AS items_value, p.v AS paid_value, round(p.v - i.v, 2) AS difference,
       CASE WHEN f.customer_id IS NULL THEN 'not_loaded' WHEN i.v IS NULL THEN 'no_items' WHEN p.v IS NULL THEN 'no_payment'
            WHEN round(p.v - i.v, 2) = 0 THEN 'matched' WHEN p.v > i.v THEN 'overpaid' ELSE 'underpaid' END AS status
FROM k LEFT JOIN f ON k.order_id IS NOT DISTINCT FROM f.order_id
       LEFT JOIN i ON k.order_id IS NOT DISTINCT FROM i.order_id
       LEFT JOIN p ON k.order_id IS NOT DISTINCT FROM p.order_id
"""


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of each order's items against what was paid, and whether the two agree.

    Orders, lines and payments are stacked and grouped once by order id, so an order
    found in any of them gets a row.  Exact repeats count once.
    """
    nothing, amount = F.lit(None).cast("double"), lambda c: F.coalesce(F.col(c), F.lit(0.0))
    lines = read_raw(spark, source_dir, "order_lines").distinct().select(
        "order_id", (amount("price") + amount("freight_value")).alias("items"), nothing.alias("paid"), F.lit(0).alias("loaded"))
    payments = read_raw(spark, source_dir, "order_payments").distinct().select(
        "order_id", nothing.alias("items"), amount("payment_value").alias("paid"), F.lit(0).alias("loaded"))
    orders = fact_orders_frame(spark, source_dir).select(
        "order_id", nothing.alias("items"), nothing.alias("paid"), F.lit(1).alias("loaded"))
    per_order = lines.unionByName(payments).unionByName(orders).groupBy("order_id").agg(
        F.round(F.sum("items"), 2).alias("items_value"), F.round(F.sum("paid"), 2).alias("paid_value"),
        F.max("loaded").alias("loaded")).withColumn("difference", F.round(F.col("paid_value") - F.col("items_value"), 2))
    status = (F.when(F.col("loaded") == 0, "not_loaded").when(F.col("items_value").isNull(), "no_items")
              .when(F.col("paid_value").isNull(), "no_payment").when(F.col("difference") == 0, "matched")
              .when(F.col("difference") > 0, "overpaid").otherwise("underpaid"))
    return per_order.select("order_id", "items_value", "paid_value", "difference", status.alias("status"))


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
s AS (SELECT customer_id, min(customer_unique_id) AS buyer FROM shoppers GROUP BY customer_id),
r AS (SELECT order_id, sum(price) AS v FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
o AS (SELECT s.buyer, date_trunc('month', f.order_purchase_timestamp)::DATE AS month, coalesce(r.v, 0) AS v
      FROM f JOIN s ON f.customer_id = s.customer_id LEFT JOIN r ON f.order_id = r.order_id WHERE s.buyer IS NOT NULL),
c AS (SELECT buyer, min(month) AS cohort_month FROM o GROUP BY buyer),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
g AS (SELECT cohort_month, cohort_size,
             unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM o)) + 1))::INT AS months_since FROM n),
a AS (SELECT c.cohort_month, date_diff('month', c.cohort_month, o.month) AS k, count(DISTINCT o.buyer) AS buyers,
             count(*) AS orders, sum(o.v) AS v FROM o JOIN c ON o.buyer = c.buyer GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.cohort_size, coalesce(a.buyers, 0) AS active_buyers, coalesce(a.orders, 0) AS orders,
       coalesce(a.v, 0)::DOUBLE AS revenue, 100.0 * coalesce(a.buyers, 0) / g.cohort_size AS retention_pct
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.k = g.months_since
"""


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers of each first-purchase month who return in later months, with their orders and revenue.

    Orders are reduced to one row per buyer and month, then to one per cohort and
    month; the months in which nobody bought are filled in on that small table.
    Orders without a known buyer are left out.
    """
    buyers = read_raw(spark, source_dir, "shoppers").groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("buyer")).where("buyer IS NOT NULL")
    revenue = read_raw(spark, source_dir, "order_lines").distinct().groupBy("order_id").agg(F.sum("price").alias("revenue"))
    orders = fact_orders_frame(spark, source_dir).select(
        "order_id", "customer_id", F.to_date(F.trunc(F.to_date("order_purchase_timestamp"), "month")).alias("month"))
    per_buyer = (orders.join(buyers, "customer_id").join(revenue, "order_id", "left").groupBy("buyer", "month")
                 .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    cohorts = (per_buyer.withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer")))
               .groupBy("cohort_month", "month")
               .agg(F.struct(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"),
                             F.sum("revenue").alias("revenue")).alias("seen"))
               .withColumn("last", F.max("month").over(Window.partitionBy())))  # one row per pair of months
    by_cohort = cohorts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "seen"))).alias("seen"), F.max("last").alias("last"))
    months = by_cohort.select(
        "cohort_month", F.try_element_at("seen", "cohort_month")["buyers"].alias("cohort_size"), "seen",
        F.posexplode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"))
    now = F.try_element_at("seen", "month")
    return months.select("cohort_month", "months_since", "cohort_size",
                         F.coalesce(now["buyers"], F.lit(0)).alias("active_buyers"),
                         F.coalesce(now["orders"], F.lit(0)).alias("orders"),
                         F.coalesce(now["revenue"], F.lit(0.0)).alias("revenue"),
                         (100.0 * F.coalesce(now["buyers"], F.lit(0)) / F.col("cohort_size")).alias("retention_pct"))


CATEGORY_AFFINITY_SQL = """
WITH c AS (SELECT DISTINCT l.order_id, coalesce(p.product_category_name, 'unknown') AS category
           FROM order_lines l JOIN catalog_products p ON l.product_id = p.product_id WHERE l.order_id IS NOT NULL),
n AS (SELECT category, count(*) AS orders FROM c GROUP BY category),
b AS (SELECT x.category AS category_a, y.category AS category_b, count(*) AS orders_both
      FROM c x JOIN c y ON x.order_id = y.order_id AND x.category < y.category GROUP BY 1, 2)
SELECT category_a, category_b, orders_both, na.orders AS orders_a, nb.orders AS orders_b,
       orders_both / na.orders AS confidence_ab, orders_both / nb.orders AS confidence_ba,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM c) / (na.orders::DOUBLE * nb.orders) AS lift
FROM b JOIN n na ON na.category = category_a JOIN n nb ON nb.category = category_b
"""


def category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of product categories bought in one order, and how much oftener than by chance.

    Orders with the same set of categories are counted together before any pair is
    formed, so pairs grow with the number of different sets, not with orders.
    """
    lines = read_raw(spark, source_dir, "order_lines").where("order_id IS NOT NULL").select("order_id", "product_id").distinct()
    products = read_raw(spark, source_dir, "catalog_products").select(
        "product_id", F.coalesce("product_category_name", F.lit("unknown")).alias("category"))
    sets = (lines.join(products, "product_id").groupBy("order_id")
            .agg(F.sort_array(F.collect_set("category")).alias("categories"))
            .groupBy("categories").agg(F.count(F.lit(1)).alias("n")))
    orders = sets.select(F.explode("categories").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("orders"))
    first = sets.select("n", "categories", F.posexplode("categories").alias("place", "category_a"))
    rest = F.slice("categories", F.col("place") + 2, F.size("categories"))
    pairs = (first.select("n", "category_a", F.explode(rest).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("n").alias("orders_both")))
    both, a, b = F.col("orders_both"), F.col("orders_a"), F.col("orders_b")
    all_orders = sets.agg(F.sum("n").cast("double")).scalar()
    return (pairs.join(orders.withColumnsRenamed({"category": "category_a", "orders": "orders_a"}), "category_a")
            .join(orders.withColumnsRenamed({"category": "category_b", "orders": "orders_b"}), "category_b")
            .select("category_a", "category_b", "orders_both", "orders_a", "orders_b", (both / a).alias("confidence_ab"),
                    (both / b).alias("confidence_ba"), (both * all_orders / (a.cast("double") * b)).alias("lift")))
