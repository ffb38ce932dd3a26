"""Orders per purchase date, maintained continuously as order extracts arrive.

Two streaming queries read the same extract files:

* ``rows`` counts every arriving row per purchase date;
* ``orders`` first drops repeated (purchase date, order id) pairs with
  streaming deduplication, then counts what is left per date.

There is deliberately no watermark: a row arriving late for an old date still
counts, so deduplication state keeps every (date, order id) seen.  The state
lives in the state store, partitioned by key across executors; for very large
streams configure the RocksDB state store provider.  Both queries run in
``complete`` mode, whose output is one row per date (bounded by the date
span).  Every micro-batch writes all of it to a new version of its table, so a
batch replayed after a restart doesn't count twice, and results read earlier
stay readable.
Checkpoints live in the shared folder, so a restarted job resumes from the
last committed batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.timestamps import parse_timestamp
from vitrine.session import shared_dir
from vitrine.sources.raw import RAW_SCHEMAS
from vitrine.sources.store import VersionedWarehouse, source_key


def purchase_rows(stream: DataFrame) -> DataFrame:
    """(purchase_date, order_id) of rows whose purchase time parses."""
    d = F.to_date(parse_timestamp("order_purchase_timestamp"))
    return stream.select(d.alias("purchase_date"), "order_id").where(F.col("purchase_date").isNotNull())


def new_extracts(spark: SparkSession, source_glob: str, listed: str) -> DataFrame:
    """The extracts not ``listed`` before; fails if a listed one has another size or time."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT"
    now = spark.read.format("binaryFile").load(source_glob).select("path", "modificationTime", "length").collect()
    try:
        known = {r.path: r for r in spark.read.schema(schema).parquet(listed).collect()}
    except AnalysisException:  # the first run
        known = {}
    if changed := [r.path for r in now if r.path in known and r != known[r.path]]:
        raise ValueError(f"extracts must not change once read; land these under new names: {changed}")
    return spark.createDataFrame([r for r in now if r.path not in known], schema)


def _new_version(table: VersionedWarehouse):
    def write(batch: DataFrame, batch_id: int) -> None:
        version = table.new_version()
        batch.write.parquet(table.table_path(version, "counts"))
        table.commit(version, f"batch {batch_id}", ["counts"])
    return write


class DailyOrdersStream:
    """Starts, resumes and reads the daily order counters for one source location."""

    def __init__(self, spark: SparkSession, source_glob: str, root: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source_glob = source_glob
        self.root = root.rstrip("/")
        self.max_files = max_files_per_trigger

    def table(self, name: str) -> VersionedWarehouse:
        return VersionedWarehouse(self.spark, f"{self.root}/{name}")

    def _source(self) -> DataFrame:
        reader = self.spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.source_glob)

    def run_available(self) -> None:
        """Processes everything available now (in one or more micro-batches), then stops.

        Spark remembers extracts by name, so each needs a new one: a known file that has
        changed would be passed over, and is an error instead.
        """
        listed = new_extracts(self.spark, self.source_glob, f"{self.root}/files")
        rows = purchase_rows(self._source())
        counters = {
            "rows": rows.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("rows")),
            "orders": (rows.dropDuplicates(["purchase_date", "order_id"])
                       .groupBy("purchase_date").agg(F.count("order_id").alias("orders"))),
        }
        started = []
        for name, df in counters.items():
            started.append(df.writeStream.outputMode("complete")
                           .foreachBatch(_new_version(self.table(name)))
                           .option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
                           .trigger(availableNow=True)
                           .queryName(f"daily_orders_{name}_{source_key(self.root)}")
                           .start())
        for q in started:
            q.awaitTermination()
        listed.write.mode("append").parquet(f"{self.root}/files")

    def result(self) -> DataFrame:
        """Counts of the newest complete batch; without any extract so far, there are none to read."""
        rows, orders = (self.table(name).read("counts") for name in ("rows", "orders"))
        return (rows.join(orders, "purchase_date", "full")
                .select("purchase_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def daily_orders_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the order extract files and returns the maintained per-date counters.

    Extract files named ``shop_orders*.parquet`` under ``source_dir`` are the
    stream; state and sinks live under the shared folder, keyed by source.
    """
    root = f"{shared_dir(spark)}/vitrine/streams/{source_key(source_dir)}/daily_orders"
    job = DailyOrdersStream(spark, f"{source_dir.rstrip('/')}/shop_orders*.parquet", root, max_files_per_trigger)
    job.run_available()
    return job.result()
