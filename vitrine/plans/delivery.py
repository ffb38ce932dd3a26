"""Delivery operations: orders waiting each day, causes of late parcels, and time to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.timestamps import SECONDS_PER_DAY, floor_days_between, parse_timestamp
from vitrine.plans.facts import FACT_ORDERS_SQL, fact_orders_frame
from vitrine.plans.shipping import one_per_key
from vitrine.sources.raw import read_raw

#: Orders that will never be delivered.
ENDED = ("canceled", "unavailable")

ORDER_BACKLOG_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
o AS (SELECT order_purchase_timestamp::DATE AS bought, order_approved_at::DATE AS approved, order_delivered_carrier_date::DATE AS handed,
             order_delivered_customer_date::DATE AS delivered, order_estimated_delivery_date::DATE AS promised
      FROM f WHERE order_status NOT IN ('canceled', 'unavailable')
        AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
d AS (SELECT unnest(generate_series(min(bought), greatest(max(bought), max(delivered)), INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT day, count(bought) AS open_orders,
       count(bought) FILTER (NOT coalesce(handed <= day, false) AND NOT coalesce(approved <= day, false)) AS awaiting_approval,
       count(bought) FILTER (NOT coalesce(handed <= day, false) AND approved <= day) AS awaiting_carrier,
       count(bought) FILTER (handed <= day) AS in_transit, count(bought) FILTER (promised < day) AS overdue
FROM d LEFT JOIN o ON bought <= day AND (delivered IS NULL OR delivered > day) GROUP BY day
"""


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders open at the end of every day, by the stage at which they wait, and those overdue.

    Each order adds to a count on the day it enters a stage and takes away on the day it
    is delivered, so orders are read once and only the daily changes are summed up.
    Orders that ended without delivery, or whose day of delivery isn't known, are left out.
    """
    day = lambda c: F.to_date(c)
    known = ~F.col("order_status").isin(*ENDED) & ~((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())
    orders = fact_orders_frame(spark, source_dir).where(known).select(
        day("order_purchase_timestamp").alias("bought"), day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("handed"), day("order_delivered_customer_date").alias("delivered"),
        day("order_estimated_delivery_date").alias("promised"))
    reached = {"open_orders": F.col("bought"), "approved": F.least("approved", "handed"), "in_transit": F.col("handed"),
               "overdue": F.date_add("promised", 1)}
    changes = []
    for name, date in reached.items():
        begin = F.when(date.isNotNull(), F.greatest(date, "bought"))
        lasts = begin.isNotNull() & (F.col("delivered").isNull() | (begin < F.col("delivered")))
        changes += [F.struct(F.when(lasts, at).alias("day"), F.lit(name).alias("count"), F.lit(step).alias("step"))
                    for at, step in ((begin, 1), (F.col("delivered"), -1))]
    daily = (orders.select(F.explode(F.array(*changes)).alias("c")).where("c.day IS NOT NULL").groupBy("c.day")
             .agg(*[F.sum(F.when(F.col("c.count") == name, F.col("c.step"))).alias(name) for name in reached]))
    span = orders.agg(F.min("bought").alias("first"), F.greatest(F.max("bought"), F.max("delivered")).alias("last"))
    days = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row for each day
    sums = days.join(daily, "day", "left").select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in reached])
    return sums.select("day", "open_orders", (F.col("open_orders") - F.col("approved")).alias("awaiting_approval"),
                       (F.col("approved") - F.col("in_transit")).alias("awaiting_carrier"), "in_transit", "overdue")


LATE_DELIVERY_CAUSES_SQL = rf"""
WITH f AS ({FACT_ORDERS_SQL}),
p AS (SELECT order_id, seller_id, max(CASE WHEN regexp_full_match(shipping_limit_date, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
                                           THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END) AS due
      FROM order_lines GROUP BY 1, 2),
x AS (SELECT p.seller_id, due, order_delivered_carrier_date AS handed, order_approved_at AS approved,
             order_delivered_customer_date AS delivered, delivery_vs_estimate > 0 AS late
      FROM p JOIN f ON p.order_id = f.order_id WHERE delivery_vs_estimate IS NOT NULL)
SELECT seller_id, count(*) AS parcels, count(*) FILTER (late) AS late_parcels,
       count(*) FILTER (late AND handed > due) AS late_by_seller, count(*) FILTER (late AND handed <= due) AS late_by_carrier,
       count(*) FILTER (late AND (handed IS NULL OR due IS NULL)) AS late_unexplained,
       avg(date_diff('second', approved, handed) / 86400.0) AS mean_handling_days,
       avg(date_diff('second', handed, delivered) / 86400.0) AS mean_transit_days
FROM x GROUP BY seller_id
"""


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late parcels of each seller by cause: handed over too late, or slow in transit.

    A parcel is what one seller sends for one order.  It is the seller's fault if the
    carrier got it after the latest limit of its lines, and unexplained if either date
    is missing.
    """
    days = lambda a, b: F.avg(F.timestamp_diff("SECOND", F.col(a), F.col(b)) / SECONDS_PER_DAY)
    parcels = (read_raw(spark, source_dir, "order_lines").groupBy("order_id", "seller_id")
               .agg(F.max(parse_timestamp("shipping_limit_date")).alias("due")))
    orders = fact_orders_frame(spark, source_dir).where("delivery_vs_estimate IS NOT NULL").select(
        "order_id", F.col("order_approved_at").alias("approved"), F.col("order_delivered_carrier_date").alias("handed"),
        F.col("order_delivered_customer_date").alias("delivered"), (F.col("delivery_vs_estimate") > 0).alias("late"))
    late = F.col("late")
    return parcels.join(orders, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("parcels"), F.count_if(late).alias("late_parcels"),
        F.count_if(late & (F.col("handed") > F.col("due"))).alias("late_by_seller"),
        F.count_if(late & (F.col("handed") <= F.col("due"))).alias("late_by_carrier"),
        F.count_if(late & (F.col("handed").isNull() | F.col("due").isNull())).alias("late_unexplained"),
        days("approved", "handed").alias("mean_handling_days"), days("handed", "delivered").alias("mean_transit_days"))


DELIVERY_SURVIVAL_CURVE_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_ORDERS_SQL}) WHERE order_status NOT IN ('canceled', 'unavailable')),
last AS (SELECT greatest(max(order_purchase_timestamp), max(order_delivered_customer_date)) AS t FROM f),
s AS (SELECT customer_id, min(upper(trim(customer_state))) AS state FROM shoppers GROUP BY customer_id),
o AS (SELECT s.state, delivery_days IS NOT NULL AS done,
             coalesce(delivery_days, floor(date_diff('second', order_purchase_timestamp, (SELECT t FROM last)) / 86400.0))::INT AS day
      FROM f LEFT JOIN s ON f.customer_id = s.customer_id
      WHERE delivery_days IS NOT NULL OR (order_delivered_customer_date IS NULL AND order_status <> 'delivered')),
d AS (SELECT state, day, count(*) AS delivered FROM o WHERE done GROUP BY 1, 2),
r AS (SELECT d.state, d.day, any_value(d.delivered) AS delivered, count(*) AS at_risk
      FROM d JOIN o ON o.state IS NOT DISTINCT FROM d.state AND o.day >= d.day GROUP BY 1, 2)
SELECT state, day, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY state ORDER BY day) AS undelivered_share
FROM r
"""


def delivery_survival_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each state's orders still undelivered after each number of days (Kaplan-Meier).

    An open order counts as undelivered for the days it has been watched, until the latest
    event among all orders, and says nothing about later days.  Orders are counted per
    state and day before anything is ordered.
    """
    orders = fact_orders_frame(spark, source_dir).where(~F.col("order_status").isin(*ENDED))
    last = orders.agg(F.greatest(F.max("order_purchase_timestamp"), F.max("order_delivered_customer_date"))).scalar()
    done = F.col("delivery_days").isNotNull()
    still_open = F.col("order_delivered_customer_date").isNull() & (F.col("order_status") != "delivered")
    states = one_per_key(read_raw(spark, source_dir, "shoppers"), "customer_id", F.upper(F.trim("customer_state")).alias("state"))
    day = F.coalesce("delivery_days", floor_days_between("order_purchase_timestamp", last)).cast("int")
    counts = (orders.where(done | still_open).select("customer_id", day.alias("day"), done.alias("done")).join(states, "customer_id", "left")
              .groupBy("state", "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("done").alias("delivered")))
    by_day = Window.partitionBy("state").orderBy("day")  # one row for each number of days
    at_risk = F.sum("ended").over(Window.partitionBy("state").orderBy(F.desc("day")))
    return (counts.withColumn("at_risk", at_risk).where("delivered > 0")
            .select("state", "day", "at_risk", "delivered",
                    F.product(1 - F.col("delivered") / F.col("at_risk")).over(by_day).alias("undelivered_share")))
