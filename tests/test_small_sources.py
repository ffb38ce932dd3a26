"""Jobs on small raw tables with rows worked out by hand, and on empty ones."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators import joins
from vitrine.operators.calendar import calendar_dimension
from vitrine.functions.timestamps import parse_timestamp
from vitrine.operators.profiling import numeric_summary
from vitrine.operators.schema import conform_schema
from vitrine.plans import calendar_study, dimensions, facts, forecast, geography, loads, profiling, sales, warehouse
from vitrine.sources.csv_extracts import CSV_WRITE_OPTIONS, csv_path, import_extracts
from vitrine.sources.raw import RAW_SCHEMAS, read_raw
from vitrine.sources.store import TableStore
from vitrine.streaming.daily_orders import daily_orders_stream

AT = "2017-05-02 10:00:00"
ROWS = {
    "shop_orders": [("o1", "c1", "delivered", AT, AT, AT, "2017-05-05 10:00:00", "2017-05-09 00:00:00"),
                    ("o2", "c2", "delivered", AT, AT, AT, "2017-05-12 10:00:00", "2017-05-09 00:00:00"),
                    ("o3", "c9", "delivered", AT, AT, AT, None, "2017-05-09 00:00:00")],
    "order_lines": [("o1", 1, "p1", "s1", AT, 10.0, 1.0), ("o1", 2, "p1", "s9", AT, 10.0, 1.0)],
    "order_payments": [("o1", 1, "boleto", 1, 22.0)],
    "order_reviews": [("r1", "o1", 5, None, "line one\nline two", AT, AT)],
    "shoppers": [("c1", "u1", 1000, "sao paulo", "SP"), ("c2", "u2", 1001, "sao paulo", "SP"), ("c3", "u3", 1002, "x", "XX")],
    "merchants": [("s1", 1000, "sao paulo", "SP")],
    "catalog_products": [("p1", "toys", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
    "category_names": [("toys", "toys")],
    "zip_geo": [(1000, -23.5, -46.6, "sao paulo", "SP")] * 2,
    "state_facts": [("SP", "São Paulo", "Southeast", 45_000_000, 40.0, 70.0, 20.0, 95.0, 248_000.0),
                    ("AC", "Acre", "North", 800_000, 15.0, 50.0, 10.0, 70.0, 164_000.0)],
    "series_payloads": [("usd_brl_rate", '[{"data": "02/05/2017", "valor": "3.1"}]')],
    "holiday_dates": [(dt.date(2017, 5, 1), "Labour Day")],
}


@pytest.fixture
def make_source(spark, tmp_path):
    def make(empty=(), name="raw"):
        for table, schema in RAW_SCHEMAS.items():
            rows = [] if table in empty else ROWS[table]
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return f"{tmp_path}/{name}"
    return make


def test_published_views_and_counts(spark, make_source):
    source = make_source()
    counts = {r.table_name: (r.row_count, r.quarantined_count) for r in warehouse.warehouse_load(spark, source).collect()}
    assert counts["fact_orders"] == (2, 1) and counts["dim_customers"] == (2, 1)
    assert counts["dim_order_items"] == (1, 1) and counts["dim_geolocation"] == (1, 0)
    assert counts["dim_payments"] == counts["dim_reviews"] == counts["dim_sellers"] == counts["dim_products"] == (1, 0)
    orders = {r.order_id: r for r in warehouse.order_analysis(spark, source).collect()}
    assert {k: (r.region, r.customer_city, r.delivery_days, r.on_time_delivery) for k, r in orders.items()} == {
        "o1": ("Southeast", "sao paulo", 3, 1), "o2": ("Southeast", "sao paulo", 10, 0)}
    assert {r.state_code: (r.total_orders, r.unique_customers) for r in warehouse.regional_performance(spark, source).collect()} == {
        "SP": (2, 2), "AC": (0, 0)}
    assert warehouse.warehouse_summary(spark, source).first().asDict() == {
        "total_orders": 2, "total_customers": 2, "total_products": 1, "total_sellers": 1, "avg_delivery_days": 6.5, "on_time_pct": 50.0}
    report = warehouse.validation_report(spark, source)
    assert report.count() == 34


def test_sales_reports(spark, make_source):
    source = make_source()
    assert sorted(map(tuple, sales.seller_ranking(spark, source).collect()), key=str) == [
        ("SP", 1, "s1", 1, 10.0, 100.0), (None, 1, "s9", 1, 10.0, 100.0)]
    assert [tuple(r) for r in sales.payment_type_mix(spark, source).collect()] == [(dt.date(2017, 5, 1), "boleto", 1, 22.0, 1.0)]
    assert {tuple(r) for r in sales.review_score_by_delivery(spark, source).collect()} == {
        ("early", 1, 5.0), ("on_time", 0, None), ("late_1_7", 0, None), ("late_over_7", 0, None)}
    assert {tuple(r) for r in geography.distinct_place_union(spark, source).collect()} == {
        ("state", "SP"), ("state", "XX"), ("city", "sao paulo"), ("city", "x")}


def test_a_load_survives_empty_tables(spark, make_source):
    for table in ("merchants", "shop_orders", "state_facts"):
        source = make_source(empty=(table,), name=table)
        assert warehouse.warehouse_load(spark, source).count() == 12
        assert warehouse.order_analysis(spark, source).count() == (2 if table == "merchants" else 0)


def test_results_stay_readable_when_jobs_run_again(spark, make_source):
    source = make_source()
    jobs = (facts.fact_orders_build, calendar_study.calendar_dimension, dimensions.state_dimension,
            dimensions.product_dimension, dimensions.geolocation_dimension)
    for job in jobs:
        first = job(spark, source)
        job(spark, source)
        assert first.count() >= 1
    store = TableStore.for_source(spark, source)
    assert len(store.versions("dim_states").superseded()) == 1
    store.begin("dim_states")  # a write that stops before its commit
    assert TableStore.for_source(spark, source).read("dim_states").count() == 2


def test_a_repeated_batch_reports_the_same_row(spark, tmp_path):
    table = loads.BatchedTable(spark, f"{tmp_path}/t", ["a"])
    batches = {k: spark.createDataFrame([(i,) for i in range(k)], "a INT") for k in (1, 2)}
    first = [(table.append(k, b), table.read(up_to=k).count()) for k, b in batches.items()]
    again = [(table.append(k, b), table.read(up_to=k).count()) for k, b in batches.items()]
    assert first == again == [(1, 1), (2, 3)]


def test_a_holiday_without_a_name_is_a_holiday(spark):
    days = spark.createDataFrame([(dt.date(2017, 5, 1), None)], RAW_SCHEMAS["holiday_dates"])
    assert [r.purchase_date for r in calendar_dimension(spark, days).where("is_holiday = 1").collect()] == [dt.date(2017, 5, 1)]


def test_missing_states_do_not_prevail(spark):
    people = spark.createDataFrame([("a", "a", 7, "x", None), ("b", "b", 7, "x", None), ("c", "c", 7, "x", "SP")], RAW_SCHEMAS["shoppers"])
    sellers = spark.createDataFrame([], RAW_SCHEMAS["merchants"])
    assert joins.zip_counts(people, sellers).first().state == "SP"


def test_timestamps_with_a_trailing_line_feed_are_rejected(spark):
    df = spark.createDataFrame([(AT,), (AT + "\n",)], "t STRING")
    assert [r[0] is None for r in df.select(parse_timestamp("t")).collect()] == [False, True]


def test_a_hot_reference_key_can_be_split(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        gated = warehouse.gate_reference(rows.withColumn("quarantine_rule", F.lit(None).cast("string")), "k",
                                         spark.range(200_000).repartition(8), "id", "missing")
        gated.collect()
        assert "skew=true" in gated._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_changed_extracts_stop_the_stream(spark, make_source):
    source = make_source()
    assert [(r.rows, r.orders) for r in daily_orders_stream(spark, source).collect()] == [(3, 3)]
    assert [(r.rows, r.orders) for r in daily_orders_stream(spark, source).collect()] == [(3, 3)]
    spark.createDataFrame(ROWS["shop_orders"] * 9, RAW_SCHEMAS["shop_orders"]).coalesce(1).write.parquet(f"{source}/shop_orders_2.parquet")
    assert [(r.rows, r.orders) for r in daily_orders_stream(spark, source).collect()] == [(30, 3)]
    known = glob.glob(f"{source}/shop_orders_2.parquet/part-*.parquet")[0]
    os.utime(known, (1, 1))
    with pytest.raises(ValueError, match="new names"):
        daily_orders_stream(spark, source)


def test_csv_extracts_come_back_unchanged(spark, tmp_path):
    # Awkward texts made up for this test.
    texts = ["a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "\ronly", " padded ", "N/A", "null", "é 🎉", "back\\slash", "\\\"", None]
    rows = ROWS | {"order_reviews": [(f"r{i}", "o1", 5, t, t, AT, AT) for i, t in enumerate(texts)], "merchants": []}
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows[table], schema).write.options(**CSV_WRITE_OPTIONS).csv(csv_path(str(tmp_path), table))
    folder = import_extracts(spark, str(tmp_path))
    for table in RAW_SCHEMAS:
        assert sorted(map(tuple, read_raw(spark, folder, table).collect()), key=str) == sorted(rows[table], key=str)
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in profiling.csv_extract_profile(spark, str(tmp_path)).collect()}
    assert profile["order_reviews", "review_comment_title"] == ("string", 13, 12, 12)
    assert profile["merchants", "seller_id"] == ("string", 0, 0, 0)
    assert warehouse.warehouse_load(spark, folder).count() == 12


def test_drifted_extracts_are_conformed(spark):
    orders = spark.createDataFrame(ROWS["shop_orders"], RAW_SCHEMAS["shop_orders"])
    drifted = {"short": orders.drop("order_approved_at"), "wide": orders.select(F.lit(1).alias("surplus"), "*"),
               "renamed": orders.select(*reversed(orders.columns)).withColumnRenamed("order_purchase_timestamp", "purchase_timestamp")}
    result = loads.conformed_orders(drifted)
    assert result.columns == [*orders.columns, "extract", "created_at"]
    got = result.collect()
    assert len({r.created_at for r in got}) == 1 and got[0].created_at
    for name in drifted:
        assert sorted(tuple(r)[:8] for r in got if r.extract == name) == sorted(
            (*r[:4], None, *r[5:]) if name == "short" else r for r in ROWS["shop_orders"])
    with pytest.raises(ValueError, match="both stand for"):
        conform_schema(orders, "a STRING", {"order_id": "a", "customer_id": "a"})


def test_merging_again_changes_nothing(spark, make_source):
    orders = facts.fact_orders_frame(spark, make_source())
    store = TableStore.for_source(spark, "merge-test")
    loads.publish_orders(store, orders.where("order_id <> 'o3'").withColumn("order_status", F.lit("shipped")))
    later = orders.where("order_id <> 'o1'")
    expected = [("o1", "shipped", "unchanged"), ("o2", "delivered", "updated"), ("o3", "delivered", "inserted")]
    for _ in range(2):
        merged = loads.merge_orders(store, later)
        assert sorted(map(tuple, merged.select("order_id", "order_status", "change").collect())) == expected


def test_quartiles_of_tiny_and_repeated_columns(spark):
    df = spark.createDataFrame([(1.0, 7.0, None), (2.0, 7.0, None), (4.0, 7.0, None)], "a DOUBLE, b DOUBLE, c DOUBLE")
    got = {r.column_name: (r["count"], r.q25, r.q50, r.q75) for r in numeric_summary(df).collect()}
    assert got == {"a": (3, 1.5, 2.0, 3.0), "b": (3, 7.0, 7.0, 7.0), "c": (0, None, None, None)}


def test_forecast_features_use_earlier_rates_only(spark):
    def rates(value):
        payload = f'[{{"data": "02/05/2017", "valor": "3.1"}}, {{"data": "05/05/2017", "valor": "{value}"}}]'
        days = forecast.known_rates(spark, spark.createDataFrame([("usd_brl_rate", payload)], RAW_SCHEMAS["series_payloads"]))
        return {r.date.isoformat(): r.usd_brl_rate for r in days.collect()}

    low, high = rates(3.5), rates(9.9)
    assert [low[f"2017-05-0{d}"] for d in range(2, 7)] == [None, 3.1, 3.1, 3.1, 3.5]
    assert {d for d in low if low[d] != high[d]} == {d for d in low if d > "2017-05-05"}
