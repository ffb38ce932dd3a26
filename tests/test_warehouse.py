"""Warehouse load: gating, all-or-nothing publishing, views and checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from vitrine.operators.cleaning import distinct_rows
from vitrine.plans import warehouse as wh
from vitrine.sources.raw import RawTables
from vitrine.sources.store import VersionedWarehouse

CASES = [
    (wh.regional_delivery_performance, wh.REGIONAL_DELIVERY_PERFORMANCE_SQL),
]


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    return {r.table_name: r for r in wh.warehouse_load(spark, sf001).collect()}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_views_match_sql(spark, sf001, loaded, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_views_match_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_load_report_covers_all_tables(loaded):
    assert list(loaded) == list(wh.WAREHOUSE_TABLES)
    assert loaded["dim_states"].row_count == 27
    assert loaded["dim_holidays"].row_count == 774
    assert loaded["dim_economic_indicators"].row_count == 774
    assert loaded["fact_orders"].quarantined_count > 0


def test_order_analysis_keeps_fact_count(spark, sf001, loaded):
    assert wh.order_analysis(spark, sf001).count() == loaded["fact_orders"].row_count


def test_quarantine_rows_carry_their_rule(spark, sf001, loaded):
    w = wh.current_warehouse(spark, sf001)
    q = w.quarantine("fact_orders")
    assert q.count() == loaded["fact_orders"].quarantined_count
    assert q.where(F.col("quarantine_rule").isNull()).count() == 0


def test_rerun_replaces_version(spark, sf001, loaded):
    store = VersionedWarehouse.for_source(spark, sf001)
    before = store.current()["version"]
    wh.warehouse_load(spark, sf001)
    after = store.current()["version"]
    assert after != before
    assert wh.current_warehouse(spark, sf001).fact_orders.count() == loaded["fact_orders"].row_count


def test_stopped_load_publishes_nothing(spark, sf001, loaded, monkeypatch):
    store = VersionedWarehouse.for_source(spark, sf001)
    before = store.current()["version"]

    def fail(*_args, **_kwargs):
        raise RuntimeError("stopped before the last table")

    load = wh.WarehouseLoad(spark, sf001)
    original = load.put

    def put(name, labelled, columns):
        if name == "dim_order_items":
            fail()
        return original(name, labelled, columns)

    monkeypatch.setattr(load, "put", put)
    with pytest.raises(RuntimeError):
        load.run()
    assert store.current()["version"] == before


def test_validation_report_has_34_checks(spark, sf001, loaded):
    rep = wh.validation_report(spark, sf001).collect()
    assert len(rep) == 34
    assert sorted(r.ordinal for r in rep) == list(range(1, 35))
    by = {r.check_name: r for r in rep}
    assert by["dim_states"].status == "PASS"
    assert by["dim_customers"].status == "FAIL"  # far fewer customers than the full data set
    assert by["fact_orders.customer_id->dim_customers.customer_id"].status == "PASS"
    assert by["fact_orders.order_id"].status == "PASS"


def test_checks_see_failures(spark, sf001, loaded):
    refs = {r.check_name: r for r in wh.check_references(spark, sf001).collect()}
    assert refs["dim_order_items.order_id->fact_orders.order_id"].observed > 0
    assert refs["dim_order_items.order_id->fact_orders.order_id"].status == "FAIL"
    rng = {r.check_name: r for r in wh.check_value_range(spark, sf001).collect()}
    assert rng["review_score_1_5"].observed == 0
    dates = wh.check_date_range(spark, sf001).first()
    assert dates.status == "PASS"


def test_value_range_tolerance(spark):
    from vitrine.operators.validation import check_value_range
    df = spark.createDataFrame([(150,)] * 99 + [(None,), (5,)], "d INT")
    assert check_value_range("x", df, "d", 0, 100, 100, "REVIEW").first().status == "PASS"
    df2 = spark.createDataFrame([(150,)] * 100, "d INT")
    assert check_value_range("x", df2, "d", 0, 100, 100, "REVIEW").first().status == "REVIEW"


def test_fused_report_agrees_with_single_checks(spark, sf001, loaded):
    rep = {(r.section, r.check_name): r for r in wh.validation_report(spark, sf001).collect()}
    singles = {
        "row_counts": wh.check_row_counts, "references": wh.check_references,
        "not_null": wh.check_not_null, "value_range": wh.check_value_range,
        "unique_keys": wh.check_unique_keys,
    }
    for section, job in singles.items():
        for r in job(spark, sf001).collect():
            key = ("views" if r.check_name.startswith("vw_") else section, r.check_name)
            assert rep[key].observed == str(r.observed) and rep[key].status == r.status


def below_shuffle(df, capsys) -> str:
    """What the plan does before its rows are first shuffled by key."""
    df.explain()
    return capsys.readouterr().out.split("Exchange hashpartitioning", 1)[1]


def test_repeated_rows_are_dropped_after_the_shuffle(spark, sf001, capsys):
    raw = RawTables(spark, sf001)
    assert "Aggregate" not in below_shuffle(wh.label_customers(raw.shoppers, raw.state_facts), capsys)


def test_first_reviews_are_chosen_after_the_shuffle(spark, sf001, capsys):
    reviews = wh.label_reviews(RawTables(spark, sf001).ordered("order_reviews"))
    plan = below_shuffle(reviews, capsys)
    assert "Aggregate" not in plan and "Sort" not in plan


def test_distinct_rows_treat_nulls_and_zeros_as_distinct_does(spark):
    rows = [(1, None, 0.0), (1, None, -0.0), (1, "a", float("nan")), (1, "a", float("nan")), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "k INT, t STRING, x DOUBLE")
    assert distinct_rows(df).count() == df.distinct().count() == 3
