"""Order-fact jobs: building fact orders and the order-level reports on them.

Each job takes ``(spark, source_dir)`` where ``source_dir`` holds the raw
extracts as ``<name>.parquet``, and returns a lazy DataFrame (jobs that must
write a table write it first and return the table read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.timestamps import parse_timestamp
from vitrine.operators import aggregates as agg
from vitrine.operators import calendar as calops
from vitrine.operators import joins, validation
from vitrine.operators import cleaning
from vitrine.plans.gating import gated_schema, read_passed, write_gated
from vitrine.sources.raw import read_raw
from vitrine.sources.store import TableStore

# DuckDB statement computing fact orders from the raw ``shop_orders`` view; it
# states the cleaning rules independently of the Spark plan.
FACT_ORDERS_SQL = r"""
WITH parsed AS (
  SELECT order_id, customer_id, order_status AS raw_status,
         lower(trim(order_status)) AS st,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS p_purchase,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS p_approved,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS p_carrier,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS p_delivered,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS p_estimated,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY order_id ORDER BY
           ((p_purchase IS NOT NULL)::INT + (p_approved IS NOT NULL)::INT + (p_carrier IS NOT NULL)::INT
            + (p_delivered IS NOT NULL)::INT + (p_estimated IS NOT NULL)::INT) DESC,
           CASE st WHEN 'delivered' THEN 0 WHEN 'canceled' THEN 1 WHEN 'unavailable' THEN 2
                   WHEN 'shipped' THEN 3 WHEN 'invoiced' THEN 4 WHEN 'processing' THEN 5
                   WHEN 'approved' THEN 6 WHEN 'created' THEN 7 ELSE 8 END,
           order_id NULLS LAST, customer_id NULLS LAST, raw_status NULLS LAST,
           order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST,
           order_delivered_carrier_date NULLS LAST, order_delivered_customer_date NULLS LAST,
           order_estimated_delivery_date NULLS LAST) AS rn
  FROM parsed
), chosen AS (
  SELECT order_id, customer_id, st AS order_status,
         p_purchase AS order_purchase_timestamp, p_approved AS order_approved_at,
         p_carrier AS order_delivered_carrier_date, p_delivered AS order_delivered_customer_date,
         p_estimated AS order_estimated_delivery_date,
         floor(date_diff('second', p_purchase, p_delivered) / 86400.0)::INT AS raw_days,
         floor(date_diff('second', p_estimated, p_delivered) / 86400.0)::INT AS delivery_vs_estimate
  FROM ranked WHERE rn = 1
), metrics AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
         CASE WHEN raw_days >= 0 THEN raw_days END AS delivery_days,
         delivery_vs_estimate,
         CASE WHEN order_delivered_customer_date IS NULL THEN NULL
              WHEN delivery_vs_estimate <= 0 THEN 1 ELSE 0 END AS on_time_delivery
  FROM chosen
)
SELECT * FROM metrics
WHERE customer_id IS NOT NULL
  AND order_status IN ('delivered','shipped','processing','unavailable','canceled','approved','invoiced','created')
  AND order_purchase_timestamp >= TIMESTAMP '2016-01-01 00:00:00'
  AND order_purchase_timestamp < TIMESTAMP '2019-01-01 00:00:00'
  AND (delivery_days IS NULL OR delivery_days <= 365)
  AND (delivery_vs_estimate IS NULL OR delivery_vs_estimate BETWEEN -365 AND 365)
"""


def fact_orders_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact orders as a lazy plan over the raw extract (nothing written)."""
    return cleaning.fact_orders(read_raw(spark, source_dir, "shop_orders"))


def fact_orders_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans raw order extracts into one fact row per order and writes fact_orders.

    Rejected orders are written to the quarantine partition with the rule they
    break; the returned DataFrame is the clean table read back.
    """
    store = TableStore.for_source(spark, source_dir)
    labelled = cleaning.label_fact_orders(read_raw(spark, source_dir, "shop_orders"))
    path, commit = store.begin("fact_orders")
    write_gated(labelled, path)
    commit()
    return read_passed(spark, path, gated_schema(labelled),
                       cleaning.FACT_ORDER_COLUMNS)


def season_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's southern season, back-to-school and Christmas-season flags."""
    return calops.season_flags(fact_orders_frame(spark, source_dir))


SEASON_FLAGS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL})
SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CASE WHEN month(order_purchase_timestamp) IN (12,1,2) THEN 'Summer'
            WHEN month(order_purchase_timestamp) IN (3,4,5) THEN 'Autumn'
            WHEN month(order_purchase_timestamp) IN (6,7,8) THEN 'Winter' ELSE 'Spring' END AS season,
       CASE WHEN (month(order_purchase_timestamp) = 2 AND day(order_purchase_timestamp) <= 14)
              OR (month(order_purchase_timestamp) = 8 AND day(order_purchase_timestamp) <= 7) THEN 1 ELSE 0 END
         AS is_back_to_school,
       CASE WHEN month(order_purchase_timestamp) = 12 THEN 1 ELSE 0 END AS christmas_season
FROM f
"""


def payday_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's payday-cycle flags."""
    return calops.payday_flags(fact_orders_frame(spark, source_dir))


PAYDAY_FLAGS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), d AS (SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM f)
SELECT order_id, purchase_date,
       (day(purchase_date) <= 3)::INT AS is_first_3_days,
       (day(purchase_date) = 1)::INT AS is_day_1,
       (day(purchase_date) BETWEEN 14 AND 16)::INT AS is_mid_month,
       (day(purchase_date) > day(last_day(purchase_date)) - 3)::INT AS is_last_3_days,
       (day(purchase_date) = 24 AND month(purchase_date) <> 12)::INT AS is_day_24_non_december
FROM d
"""


def order_time_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the raw order extract and the span of its parseable purchases."""
    raw = read_raw(spark, source_dir, "shop_orders")
    return agg.time_span(raw.select(parse_timestamp("order_purchase_timestamp").alias("ts")), "ts",
                         first="first_purchase", last="last_purchase")


ORDER_TIME_SPAN_SQL = r"""
WITH p AS (
  SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM shop_orders
), a AS (SELECT count(*) AS rows, min(ts) AS first_purchase, max(ts) AS last_purchase FROM p)
SELECT rows, first_purchase, last_purchase,
       CAST(floor(date_diff('second', first_purchase, last_purchase) / 86400.0) AS BIGINT) AS span_days,
       round(CAST(floor(date_diff('second', first_purchase, last_purchase) / 86400.0) AS DOUBLE) / 365.25, 1)
         AS span_years
FROM a
"""


def orders_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts per year, month, day of month and weekday of purchase."""
    return agg.counts_by_period(fact_orders_frame(spark, source_dir), "order_purchase_timestamp")


ORDERS_BY_PERIOD_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS x FROM f)
SELECT 'year' AS period, year(x)::INT AS value, count(*) AS orders FROM d GROUP BY 2
UNION ALL SELECT 'month', month(x)::INT, count(*) FROM d GROUP BY 2
UNION ALL SELECT 'day_of_month', day(x)::INT, count(*) FROM d GROUP BY 2
UNION ALL SELECT 'weekday', (isodow(x) - 1)::INT, count(*) FROM d GROUP BY 2
"""


def order_status_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and share of all orders per (normalised) order status."""
    return agg.value_share(fact_orders_frame(spark, source_dir), "order_status", "orders")


ORDER_STATUS_SHARE_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL})
SELECT order_status, count(*) AS orders,
       round(100.0 * count(*) / (SELECT count(*) FROM f), 2)::DOUBLE AS pct
FROM f GROUP BY order_status
"""


def delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, orders with a delivery time, mean delivery days and on-time share."""
    return agg.delivery_kpis(fact_orders_frame(spark, source_dir))


DELIVERY_KPIS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL})
SELECT count(*) AS total_orders, count(delivery_days) AS orders_with_delivery_days,
       round(avg(delivery_days), 1)::DOUBLE AS avg_delivery_days,
       round(100.0 * avg(on_time_delivery), 1)::DOUBLE AS on_time_pct
FROM f
"""


def delivery_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders: with a delivery time, on time and late."""
    return agg.delivery_outcomes(fact_orders_frame(spark, source_dir))


DELIVERY_OUTCOMES_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL})
SELECT count(*) AS delivered_orders, count(delivery_days) AS with_delivery_days,
       count(*) FILTER (WHERE on_time_delivery = 1) AS on_time,
       count(*) FILTER (WHERE on_time_delivery = 0) AS late
FROM f WHERE order_status = 'delivered'
"""


def order_status_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per stored status text and whether the text is an allowed status."""
    raw = read_raw(spark, source_dir, "shop_orders")
    return validation.domain_audit(raw, "order_status", cleaning.ORDER_STATUSES)


ORDER_STATUS_AUDIT_SQL = """
SELECT order_status, count(*) AS rows,
       CASE WHEN order_status IN ('delivered','shipped','processing','unavailable','canceled',
                                  'approved','invoiced','created') THEN 1 ELSE 0 END AS allowed
FROM shop_orders GROUP BY order_status
"""


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines (repeats included) whose order id is not in the order extract."""
    lines = read_raw(spark, source_dir, "order_lines")
    orders = read_raw(spark, source_dir, "shop_orders")
    return joins.orphan_rows(lines, "order_id", orders, "order_id")


ORPHAN_ORDER_LINES_SQL = """
SELECT l.* FROM order_lines l
WHERE l.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
"""


def payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment count, non-positive count, min, max and mean (exact repeats once)."""
    return agg.payment_summary(read_raw(spark, source_dir, "order_payments").distinct())


PAYMENT_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_payments)
SELECT count(*) AS payments, count(*) FILTER (WHERE payment_value <= 0) AS non_positive,
       min(payment_value) AS min_value, max(payment_value) AS max_value,
       round(avg(payment_value), 2)::DOUBLE AS avg_value
FROM p
"""


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: orders, items, revenue and on-time rate of its delivered orders."""
    lines = read_raw(spark, source_dir, "order_lines").distinct()
    return joins.seller_delivery_performance(lines, fact_orders_frame(spark, source_dir))


SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), l AS (SELECT DISTINCT * FROM order_lines),
j AS (SELECT l.seller_id, l.order_id, l.price, f.on_time_delivery FROM l JOIN f ON l.order_id = f.order_id),
o AS (SELECT seller_id, order_id, max(on_time_delivery) AS on_time FROM j GROUP BY 1, 2)
SELECT j.seller_id, count(DISTINCT j.order_id) AS orders, count(*) AS items, sum(j.price) AS revenue,
       (SELECT count(*) FROM o WHERE o.seller_id = j.seller_id AND o.on_time IS NOT NULL) AS delivered_orders,
       (SELECT 100.0 * avg(o.on_time) FROM o WHERE o.seller_id = j.seller_id AND o.on_time IS NOT NULL)
         AS on_time_pct
FROM j GROUP BY j.seller_id
"""
