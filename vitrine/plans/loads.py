"""Load mechanics: constraint counts before writing, batched appends by column
name, merging later extracts, conforming drifted ones, and exporting review text
to CSV and back.

Appends are idempotent: each batch lands in its own partition of the target
table and is written with dynamic partition overwrite, so a batch retried
after a stop replaces its own earlier attempt instead of adding rows twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators import cleaning
from vitrine.plans.dimensions import review_frame
from vitrine.plans.facts import FACT_ORDERS_SQL, fact_orders_frame
from vitrine.operators.schema import conform_schema
from vitrine.session import shared_dir
from vitrine.sources.csv_extracts import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from vitrine.sources.raw import RAW_SCHEMAS, read_raw, read_raw_ordered
from vitrine.sources.store import TableStore, source_key

CONSTRAINT_RULES = ("primary_key", "not_null_customer_id", "status_allowed", "purchase_range",
                    "delivery_days_range", "delivery_vs_estimate_range", "foreign_key_customer")

# Date splitting the two append batches: purchases before it go in batch 1.
APPEND_SPLIT = "2018-01-01 00:00:00"

# Names that order extracts have used for columns of the order schema.
RENAMED_ORDER_COLUMNS = {"purchase_timestamp": "order_purchase_timestamp"}


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate order rows breaking each warehouse constraint, counted before any write.

    Candidates are the rows chosen per order id, before quarantine.  One
    aggregation counts every rule; the customer check is a left join against
    the distinct customer ids.
    """
    cand = cleaning.order_candidates(read_raw(spark, source_dir, "shop_orders"), with_variants=True)
    keys = (read_raw(spark, source_dir, "shoppers").select(F.col("customer_id").alias("_cid"))
            .distinct().withColumn("_known", F.lit(True)))
    joined = cand.join(keys, cand["customer_id"] == keys["_cid"], "left")
    lo, hi = (F.lit(v).cast("timestamp_ntz") for v in cleaning.PURCHASE_WINDOW)
    status, purchase = F.col("order_status"), F.col("order_purchase_timestamp")
    dve = F.col("delivery_vs_estimate")
    counts = joined.agg(
        F.count_if(F.col("raw_variants") > 1).alias("primary_key"),
        F.count_if(F.col("customer_id").isNull()).alias("not_null_customer_id"),
        F.count_if(status.isNotNull() & ~status.isin(*cleaning.ORDER_STATUSES)).alias("status_allowed"),
        F.count_if(purchase.isNull() | (purchase < lo) | (purchase >= hi)).alias("purchase_range"),
        F.count_if(F.col("delivery_days") > cleaning.MAX_DELIVERY_DAYS).alias("delivery_days_range"),
        F.count_if((dve < -cleaning.MAX_ESTIMATE_GAP_DAYS) | (dve > cleaning.MAX_ESTIMATE_GAP_DAYS))
        .alias("delivery_vs_estimate_range"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("_known").isNull())
        .alias("foreign_key_customer"))
    return counts.unpivot([], list(CONSTRAINT_RULES), "rule", "violations")


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH raw AS (SELECT order_id, count(DISTINCT (order_id, customer_id, order_status, order_purchase_timestamp,
                    order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
                    order_estimated_delivery_date)) AS variants
             FROM shop_orders GROUP BY order_id),
cand AS ({FACT_ORDERS_SQL.rsplit("SELECT * FROM metrics", 1)[0]} SELECT * FROM metrics)
SELECT 'primary_key' AS rule, (SELECT count(*) FROM raw WHERE variants > 1) AS violations
UNION ALL SELECT 'not_null_customer_id', (SELECT count(*) FROM cand WHERE customer_id IS NULL)
UNION ALL SELECT 'status_allowed', (SELECT count(*) FROM cand WHERE order_status IS NOT NULL AND order_status NOT IN
   ('delivered','shipped','processing','unavailable','canceled','approved','invoiced','created'))
UNION ALL SELECT 'purchase_range', (SELECT count(*) FROM cand WHERE order_purchase_timestamp IS NULL
   OR order_purchase_timestamp < TIMESTAMP '2016-01-01' OR order_purchase_timestamp >= TIMESTAMP '2019-01-01')
UNION ALL SELECT 'delivery_days_range', (SELECT count(*) FROM cand WHERE delivery_days > 365)
UNION ALL SELECT 'delivery_vs_estimate_range', (SELECT count(*) FROM cand
   WHERE delivery_vs_estimate < -365 OR delivery_vs_estimate > 365)
UNION ALL SELECT 'foreign_key_customer', (SELECT count(*) FROM cand WHERE customer_id IS NOT NULL
   AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL))
"""


class BatchedTable:
    """A Parquet table filled batch by batch, each batch in its own partition."""

    def __init__(self, spark: SparkSession, path: str, columns: list[str]):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.schema: StructType | None = None

    def append(self, batch_id: int, batch: DataFrame) -> int:
        """Appends ``batch`` by column name; retrying a batch id replaces that batch.

        Returns the number of rows appended (observed during the write).
        """
        missing = set(self.columns) - set(batch.columns)
        if missing:
            raise ValueError(f"batch lacks columns {sorted(missing)}")
        obs = Observation()
        aligned = (batch.select(*[F.col(c) for c in self.columns])
                   .withColumn("batch_id", F.lit(batch_id))
                   .observe(obs, F.count(F.lit(1)).alias("rows")))
        self.schema = aligned.schema
        (aligned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))
        return int(obs.get["rows"])

    def read(self, up_to: int | None = None) -> DataFrame:
        """The table, or only its batches up to a number, so that a repeated batch reports the same size."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        rows = reader.parquet(self.path)
        return (rows if up_to is None else rows.where(F.col("batch_id") <= up_to)).select(*self.columns)


def fact_orders_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads fact orders into an empty table in two appended batches.

    Batch 1 holds orders purchased before 2018, batch 2 the rest; each batch's
    columns arrive in reverse order and are appended by name.  One row per
    batch: rows appended and the table size read back afterwards.  The table
    stays where it is, so a job that was stopped continues it.
    """
    facts = fact_orders_frame(spark, source_dir)
    columns = list(cleaning.FACT_ORDER_COLUMNS)
    table = BatchedTable(spark, f"{shared_dir(spark)}/vitrine/appends/{source_key(source_dir)}/fact_orders", columns)
    split = F.lit(APPEND_SPLIT).cast("timestamp_ntz")
    batches = [(1, facts.where(F.col("order_purchase_timestamp") < split)),
               (2, facts.where(F.col("order_purchase_timestamp") >= split))]
    rows = []
    for batch_id, batch in batches:
        appended = table.append(batch_id, batch.select(*reversed(columns)))
        rows.append((batch_id, appended, table.read(up_to=batch_id).count()))
    return spark.createDataFrame(rows, "batch INT, appended_rows BIGINT, total_rows BIGINT")


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports review ids and messages to a headered CSV data set and reads it back.

    Every export gets a new folder and, once complete, takes the place of the earlier
    one, whose files stay for results that still read them.  Messages with commas,
    quotes, line breaks, padding, accents and emoji survive unchanged; NULL messages
    come back as NULL.
    """
    reviews = review_frame(read_raw_ordered(spark, source_dir, "order_reviews"))
    path, commit = TableStore.for_source(spark, source_dir, area="exports").begin("review_messages_csv")
    reviews.select("review_id", "review_comment_message").write.options(**CSV_WRITE_OPTIONS).csv(path)
    commit()
    return (spark.read.schema("review_id STRING, review_comment_message STRING")
            .options(**CSV_READ_OPTIONS).csv(path))


def conformed_orders(extracts: dict[str, DataFrame]) -> DataFrame:
    """Order extracts with drifted columns, stacked in the order schema.

    Adds the name of each row's ``extract`` and ``created_at``, the load time, which all
    rows of a run share.
    """
    parts = [conform_schema(df, RAW_SCHEMAS["shop_orders"], RENAMED_ORDER_COLUMNS).withColumn("extract", F.lit(name))
             for name, df in extracts.items()]
    return reduce(DataFrame.unionByName, parts).withColumn("created_at", F.current_timestamp())


MERGED_ORDERS = "merged_orders"


def publish_orders(store: TableStore, orders: DataFrame) -> None:
    """Writes the first version of the merged order table."""
    store.write(MERGED_ORDERS, orders.select(*cleaning.FACT_ORDER_COLUMNS, F.lit("unchanged").alias("change")))


def merge_orders(store: TableStore, extract: DataFrame) -> DataFrame:
    """Brings the published order table up to date from a later extract, by order id.

    Orders of the extract replace published ones that differ and add those that are
    new.  ``change`` tells how an order got its present values: 'unchanged' since the
    first version, 'inserted' or 'updated'.  The result is a new version that becomes
    visible once it is complete, and an order equal to the published one stays as it
    is, so a merge can be repeated after a stop or a success.
    """
    columns = cleaning.FACT_ORDER_COLUMNS
    old = store.read(MERGED_ORDERS).select(F.struct(*columns).alias("old"), "change")
    new = extract.select(F.struct(*columns).alias("new"))
    change = (F.when(F.col("old").isNull(), "inserted")
              .when(F.col("new").isNull() | F.col("new").eqNullSafe(F.col("old")), F.col("change"))
              .otherwise("updated"))
    merged = (old.join(new, F.col("old.order_id").eqNullSafe(F.col("new.order_id")), "full")
              .select(F.coalesce("new", "old").alias("row"), change.alias("change")))
    store.write(MERGED_ORDERS, merged.select("row.*", "change"))
    return store.read(MERGED_ORDERS)
