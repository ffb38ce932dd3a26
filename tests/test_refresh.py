"""Refreshing the published warehouse from a later extract."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.plans import refresh, warehouse
from vitrine.sources.raw import RAW_TABLES, ExtractTables, RawTables

ORDER_TABLES = ("shop_orders", "order_lines", "order_payments", "order_reviews")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def extracts(spark, sf0001):
    """Raw tables split by order; a third of the customers arrives only with the later extract.

    In the first extract some orders have another status, and some that pass later are rejected.
    """
    raw = RawTables(spark, sf0001)
    tables = {name: raw.ordered(name) if name == "order_reviews" else getattr(raw, name) for name in RAW_TABLES}
    part = F.pmod(F.crc32("order_id"), F.lit(5))
    late_customer = F.pmod(F.crc32("customer_id"), F.lit(3)) == 0
    first = {n: t.where(part < 3) if n in ORDER_TABLES else t for n, t in tables.items()}
    first["shop_orders"] = tables["shop_orders"].where(part < 4).withColumn(
        "order_status", F.when(part == 3, F.when(F.crc32("order_id") % 2 == 0, "made up").otherwise("shipped")).otherwise(F.col("order_status")))
    first["shoppers"] = tables["shoppers"].where(~late_customer)
    later = {n: tables[n].where(part >= 3) for n in ORDER_TABLES}
    later["shoppers"] = tables["shoppers"].where(late_customer)
    return ExtractTables(**first), ExtractTables(**later)


def test_refreshed_tables_equal_a_full_load(spark, sf0001, extracts):
    first, later = extracts
    source = f"{sf0001}#refreshed"
    warehouse.WarehouseLoad(spark, source, first).run()
    report = {r.table_name: r for r in refresh.refresh_warehouse(spark, source, later).collect()}
    full = {r.table_name: r for r in warehouse.warehouse_load(spark, sf0001).collect()}
    whole = warehouse.current_warehouse(spark, sf0001)
    once = warehouse.current_warehouse(spark, source)
    assert {n: (r.rows_after, r.quarantined_count) for n, r in report.items()} == {
        n: (r.row_count, r.quarantined_count) for n, r in full.items()}
    assert report["fact_orders"].rows_before < report["fact_orders"].rows_after
    changed = ("fact_orders", "dim_customers", "dim_order_items", "dim_payments", "dim_reviews")
    for name in changed:
        assert same_rows(once.table(name), whole.table(name)), name
    assert len(once.stored_in("dim_payments")) == 2  # old payments were not written again
    assert once.stored_in("dim_geolocation") == [v for v in once.stored_in("dim_payments") if v != once.version]

    assert once.wh.superseded() == []  # the first version still holds rows of the second

    again = refresh.WarehouseRefresh(once, later, most_segments=1).run()
    for name in changed:
        assert same_rows(again.table(name), whole.table(name)), name
    assert again.order_analysis().count() == whole.order_analysis().count()


def test_a_stopped_refresh_publishes_nothing(spark, sf0001, extracts, monkeypatch):
    first, later = extracts
    source = f"{sf0001}#stopped"
    warehouse.WarehouseLoad(spark, source, first).run()
    before = warehouse.current_warehouse(spark, source).version

    def stop(self):
        raise RuntimeError("stopped before the last table")

    monkeypatch.setattr(refresh.WarehouseRefresh, "_reviews", stop)
    with pytest.raises(RuntimeError):
        refresh.refresh_warehouse(spark, source, later)
    assert warehouse.current_warehouse(spark, source).version == before
