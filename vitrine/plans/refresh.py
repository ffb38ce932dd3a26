"""Bringing the published warehouse up to date from a later extract.

A refresh reads the later extract and the published tables, never the earlier
extracts.  Rows of the later extract replace published rows with their key.  What is
stored is kept in segments, one for each load or refresh that wrote rows of a table: a
refresh writes one new segment and only rewrites those in which it replaces rows, so new
order lines, payments and reviews are added without touching the old ones.  The manifest
row that names the segments of all tables is written last and makes them visible together.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import warehouse
from vitrine.plans.gating import RULE, write_gated
from vitrine.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from vitrine.sources.raw import ExtractTables, RawTables
from vitrine.sources.store import observe_write

#: A table with more segments is written anew as one.
MOST_SEGMENTS = 30


class WarehouseRefresh:
    """One merge of a later extract into a new version of the warehouse."""

    def __init__(self, published: Warehouse, later: ExtractTables | RawTables, most_segments: int = MOST_SEGMENTS):
        self.old = published
        self.spark, self.wh = published.spark, published.wh
        self.later = later
        self.most_segments = most_segments
        self.version = self.wh.new_version()
        self.segments = {name: published.stored_in(name) for name in WAREHOUSE_TABLES}
        for name in ("keys_states", "keys_products", "keys_sellers"):  # of tables that a refresh leaves alone
            self.segments[name] = published.stored_in(name)

    def keys(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*[self.wh.table_path(v, f"keys_{name}") for v in self.segments[f"keys_{name}"]])

    def replace(self, name: str, key: str, labelled: DataFrame) -> None:
        """Puts labelled rows in the place of all published rows that share a ``key`` with them."""
        path = self.wh.table_path(self.version, f"changes_{name}")
        found = observe_write(labelled, path, {"n": F.count(F.lit(1))})
        if not found["n"]:
            return
        changes = self.spark.read.parquet(path)
        published = self.old.rows(name)
        keys = changes.select(F.col(key).alias("_key")).distinct()
        same = published[key].eqNullSafe(keys["_key"])
        touched = {r.segment for r in published.join(keys, same, "left_semi").select("segment").distinct().collect()}
        stored = self.old.stored_in(name)
        if len(stored) >= self.most_segments:
            touched = set(stored)
        kept = published.where(F.col("segment").isin(*touched)).join(keys, same, "left_anti").drop("gate", "segment")
        write_gated(kept.unionByName(changes) if touched else changes, self.wh.table_path(self.version, name))
        self.segments[name] = [v for v in stored if v not in touched] + [self.version]

    def _customers_and_orders(self) -> None:
        self.replace("dim_customers", "customer_id", warehouse.label_customers(self.later.shoppers, self.keys("states")))
        new = Warehouse(self.spark, self.wh, self.version, self.segments)
        customers = new.dim_customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
        orders = warehouse.label_orders(self.later.shop_orders, customers)
        # Orders that were rejected only because their customer hadn't arrived yet.
        waiting = self.old.quarantine("fact_orders").where(F.col(RULE) == warehouse.CUSTOMER_MISSING)
        arrived = (waiting.join(customers, "customer_id", "left_semi").select(*waiting.columns)
                   .join(self.later.shop_orders.select("order_id"), "order_id", "left_anti").select(*waiting.columns)
                   .withColumn(RULE, F.lit(None).cast("string")))
        self.replace("fact_orders", "order_id", orders.unionByName(arrived))

    def _items(self) -> None:
        self.replace("dim_order_items", "order_id", warehouse.label_items(
            self.later.order_lines, self.keys("products"), self.keys("sellers")))

    def _payments(self) -> None:
        self.replace("dim_payments", "order_id",
                     self.later.order_payments.distinct().withColumn(RULE, F.lit(None).cast("string")))

    def _reviews(self) -> None:
        """A review id keeps the row that landed first, be it published or later."""
        later = warehouse.label_reviews(self.later.ordered("order_reviews"))
        known = self.old.rows("dim_reviews").select(F.col("review_id").alias("_id"), F.col("landed").alias("_landed"))
        first = later.join(known, later["review_id"].eqNullSafe(known["_id"]), "left").where(
            F.col("_landed").isNull() | (F.col("landed") < F.col("_landed")))
        self.replace("dim_reviews", "review_id", first.drop("_id", "_landed"))

    def run(self) -> Warehouse:
        """Writes the changed tables, commits the new version and registers its views."""
        with ThreadPoolExecutor(max_workers=4) as pool:
            steps = [pool.submit(step) for step in (self._customers_and_orders, self._items, self._payments, self._reviews)]
            for step in steps:
                step.result()
        source = self.wh.current()["source"]
        self.wh.commit(self.version, source, list(WAREHOUSE_TABLES), self.segments)
        new = Warehouse(self.spark, self.wh, self.version, self.segments)
        new.register_views()
        return new


def _sizes(published: Warehouse, rows: str) -> DataFrame:
    """Published and quarantined rows of every table, counted from the stored partitions."""
    gates = reduce(DataFrame.unionByName, [
        published.rows(name).select(F.lit(name).alias("table_name"), "gate") for name in WAREHOUSE_TABLES])
    return gates.groupBy("table_name").agg(
        F.count_if(F.col("gate") == "pass").alias(rows),
        F.count_if(F.col("gate") == "quarantine").alias("quarantined_count"))


def refresh_warehouse(spark: SparkSession, source_dir: str, later: ExtractTables | RawTables) -> DataFrame:
    """Merges a later extract into the warehouse published from ``source_dir``.

    The extract brings orders, order lines, payments, reviews and customers; all other
    tables stay as they are.  It has all rows of each order that it brings.  An order, or a
    customer, is replaced by its later row, and withdrawn if that is rejected.  Lines and payments of an order are replaced together.
    A review id keeps the row that landed first.  Orders that waited for their customer are
    published once it arrives.  Merging an extract again, after a stop or a success, leaves
    the same rows.

    Returns a row per table: table_name, rows_before, rows_after and quarantined_count.
    """
    old = warehouse.current_warehouse(spark, source_dir)
    new = WarehouseRefresh(old, later).run()
    before = _sizes(old, "rows_before").drop("quarantined_count")
    return before.join(_sizes(new, "rows_after"), "table_name").select(
        "table_name", "rows_before", "rows_after", "quarantined_count")
