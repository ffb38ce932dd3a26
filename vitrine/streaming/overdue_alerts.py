"""Alerts for orders that missed their promised date, kept up to date as extracts arrive.

Order and line extracts are two streams in arbitrary batches, and no row may be dropped
for lateness, so neither a watermark nor a stream-stream join fits.  What an alert needs
of an order are greatest and least values, which can be taken batch by batch: each
micro-batch is reduced to one row an order and added under its batch number.  A batch
repeated after a stop replaces itself, and repeated rows change nothing.  After each
run the parts are brought together and the current alerts become a new table version: alerts
appear once the clock, the latest purchase seen, has passed the promised date, and are
closed or withdrawn when later rows say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.timestamps import SECONDS_PER_DAY, parse_timestamp
from vitrine.operators.cleaning import PURCHASE_WINDOW
from vitrine.session import shared_dir
from vitrine.sources.raw import RAW_SCHEMAS
from vitrine.sources.store import VersionedWarehouse, source_key
from vitrine.streaming.daily_orders import new_extracts

OVERDUE_ORDER_ALERTS_SQL = r"""
WITH p AS (SELECT order_id, lower(trim(order_status)) AS status,
      CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS bought,
      CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered,
      CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS promised
      FROM shop_orders),
c AS (SELECT max(bought) AS now FROM p WHERE bought >= '2016-01-01' AND bought < '2019-01-01'),
o AS (SELECT order_id, max(promised) AS promised_at, min(delivered) AS delivered_at FROM p GROUP BY order_id
      HAVING NOT bool_or(coalesce(status IN ('canceled', 'unavailable'), false))
         AND NOT (min(delivered) IS NULL AND bool_or(coalesce(status = 'delivered', false))))
SELECT o.order_id, l.seller_id, promised_at, delivered_at, CASE WHEN delivered_at IS NULL THEN 'open' ELSE 'closed' END AS alert
FROM o LEFT JOIN (SELECT DISTINCT order_id, seller_id FROM order_lines) l ON o.order_id = l.order_id
WHERE coalesce(delivered_at, (SELECT now FROM c)) >= promised_at + INTERVAL 24 HOUR
"""


def order_states(orders: DataFrame) -> DataFrame:
    """One row an order with what decides its alert; such rows can be combined with ``combined``."""
    status, bought = F.lower(F.trim("order_status")), parse_timestamp("order_purchase_timestamp")
    low, high = (F.lit(t).cast("timestamp_ntz") for t in PURCHASE_WINDOW)
    is_in = lambda *names: F.coalesce(status.isin(*names), F.lit(False))
    return combined(orders.select(
        "order_id", parse_timestamp("order_estimated_delivery_date").alias("promised_at"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_at"), is_in("canceled", "unavailable").alias("ended"),
        is_in("delivered").alias("said_delivered"), F.when((bought >= low) & (bought < high), bought).alias("clock")))


def combined(states: DataFrame) -> DataFrame:
    return states.groupBy("order_id").agg(
        F.max("promised_at").alias("promised_at"), F.min("delivered_at").alias("delivered_at"), F.max("ended").alias("ended"),
        F.max("said_delivered").alias("said_delivered"), F.max("clock").alias("clock"))


def overdue(states: DataFrame, sellers: DataFrame) -> DataFrame:
    """Alerts by the combined states of all orders, one for each seller of an overdue order."""
    clock = states.agg(F.max("clock")).scalar()
    late = F.timestamp_diff("SECOND", F.col("promised_at"), F.coalesce("delivered_at", clock)) >= SECONDS_PER_DAY
    never = F.col("ended") | (F.col("said_delivered") & F.col("delivered_at").isNull())
    return states.where(late & ~never).join(sellers.distinct(), "order_id", "left").select(
        "order_id", "seller_id", "promised_at", "delivered_at", F.when(F.col("delivered_at").isNull(), "open").otherwise("closed").alias("alert"))


class OverdueAlerts:
    """Starts, resumes and reads the alerts for one location of extracts."""

    #: What a micro-batch of each stream is reduced to.
    STREAMS = {"shop_orders": order_states, "order_lines": lambda lines: lines.select("order_id", "seller_id").distinct()}

    def __init__(self, spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = root.rstrip("/")
        self.max_files = max_files_per_trigger
        self.alerts = VersionedWarehouse(spark, f"{self.root}/alerts")

    def run_available(self) -> None:
        """Takes in all extracts that have arrived, then publishes the current alerts."""
        started = []
        for name, reduce in self.STREAMS.items():
            files = f"{self.source_dir}/{name}*.parquet"
            listed = new_extracts(self.spark, files, f"{self.root}/files/{name}")
            reader = self.spark.readStream.schema(RAW_SCHEMAS[name])
            if self.max_files:
                reader = reader.option("maxFilesPerTrigger", self.max_files)

            def add(batch: DataFrame, number: int, name: str = name, reduce=reduce) -> None:
                reduce(batch).write.mode("overwrite").parquet(f"{self.root}/{name}/batch={number}")

            query = (reader.parquet(files).writeStream.foreachBatch(add).trigger(availableNow=True)
                     .option("checkpointLocation", f"{self.root}/checkpoints/{name}").start())
            started.append((query, listed, name))
        for query, listed, name in started:
            query.awaitTermination()
            listed.write.mode("append").parquet(f"{self.root}/files/{name}")
        orders, lines = (self.spark.read.parquet(f"{self.root}/{name}").drop("batch") for name in self.STREAMS)
        version = self.alerts.new_version()
        overdue(combined(orders), lines).write.parquet(self.alerts.table_path(version, "alerts"))
        self.alerts.commit(version, self.source_dir, ["alerts"])

    def current(self) -> DataFrame:
        return self.alerts.read("alerts")


def overdue_order_alerts(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders delivered, or still open, a day or more after the promised date, with the sellers to chase.

    Extracts named ``shop_orders*.parquet`` and ``order_lines*.parquet`` under
    ``source_dir`` are the streams; a later call takes in new ones only.
    """
    job = OverdueAlerts(spark, source_dir, f"{shared_dir(spark)}/vitrine/streams/{source_key(source_dir)}/overdue", max_files_per_trigger)
    job.run_available()
    return job.current()
