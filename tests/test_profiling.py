"""Profiling jobs and duplicate diagnostics."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_matches
from vitrine.plans import profiling as pr
from vitrine.sources.raw import RAW_TABLES

CASES = [
    (pr.dataset_inventory, pr.DATASET_INVENTORY_SQL),
    (pr.product_numeric_summary, pr.PRODUCT_NUMERIC_SUMMARY_SQL),
    (pr.null_category_completeness, pr.NULL_CATEGORY_COMPLETENESS_SQL),
    (pr.review_duplicate_breakdown, pr.REVIEW_DUPLICATE_BREAKDOWN_SQL),
    (pr.review_key_conflicts, pr.REVIEW_KEY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_breakdown_law(spark, odd_dir):
    r = pr.review_duplicate_breakdown(spark, odd_dir).first()
    pdf = pq.read_table(os.path.join(odd_dir, "order_reviews.parquet")).to_pandas()
    assert r.full_duplicates + r.conflicts + pdf.review_id.nunique() == r.rows


def test_key_conflicts_small(spark):
    from vitrine.operators.profiling import duplicate_breakdown, key_conflict_rows
    rows = [("k", "A"), ("k", "A"), ("k", "B"), ("j", "C")]
    df = spark.createDataFrame(rows, "key STRING, v STRING")
    r = duplicate_breakdown(df, "key").first()
    assert (r.full_duplicates, r.key_duplicates, r.conflicts) == (1, 2, 1)
    assert [tuple(x) for x in key_conflict_rows(df, "key").collect()] == [("k", "B")]


def test_column_profile_against_pandas(spark, odd_dir):
    got = {(r.table_name, r.column_name): r for r in pr.column_profile(spark, odd_dir).collect()}
    for table in RAW_TABLES:
        pdf = pq.read_table(os.path.join(odd_dir, f"{table}.parquet")).to_pandas()
        for col in pdf.columns:
            r = got[(table, col)]
            nulls = int(pdf[col].isna().sum())
            assert r.null_count == nulls
            assert r.null_pct == pytest.approx(100.0 * nulls / len(pdf) if len(pdf) else 0.0)
            distinct = pdf[col].dropna().nunique()
            assert len(r.examples) == min(3, distinct)
            assert len(set(r.examples)) == len(r.examples)
            assert all(len(e) <= 50 for e in r.examples)
    assert got[("order_lines", "order_item_id")].data_type == "int"
    assert got[("holiday_dates", "date")].data_type == "date"


def test_column_roles(spark, sf001):
    got = {(r.table_name, r.column_name): r for r in pr.column_role_profile(spark, sf001).collect()}
    assert got[("catalog_products", "product_width_cm")].is_id == 1
    assert got[("shop_orders", "order_purchase_timestamp")].is_date == 1
    assert got[("shop_orders", "order_status")].distinct_values is None
    pdf = pq.read_table(os.path.join(sf001, "shoppers.parquet")).to_pandas()
    r = got[("shoppers", "customer_unique_id")]
    assert r.distinct_values == pdf.customer_unique_id.nunique()
    assert r.unique_pct == pytest.approx(100.0 * pdf.customer_unique_id.nunique()
                                         / pdf.customer_unique_id.notna().sum())


def test_reports_build(spark, sf001):
    rep = pr.data_profile_report(spark, sf001)
    assert rep.columns == ["section", "item", "metric", "value"]
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert sections == {"inventory", "nulls", "ids", "time_span", "duplicates"}
    diag = pr.debug_diagnostics(spark, sf001)
    assert diag.where("section = 'order_statuses'").count() >= 1


def test_profile_report_agrees_with_jobs(spark, sf001):
    rep = pr.data_profile_report(spark, sf001)
    inv = {(r.item, r.metric): r.value for r in rep.where("section = 'inventory'").collect()}
    for r in pr.dataset_inventory(spark, sf001).where("table_name <> 'TOTAL'").collect():
        assert inv[(r.table_name, "rows")] == r.rows and inv[(r.table_name, "columns")] == r.columns
    nulls = {(r.item, r.metric): r.value for r in rep.where("section = 'nulls'").collect()}
    for r in pr.column_profile(spark, sf001).collect():
        assert nulls[(f"{r.table_name}.{r.column_name}", "null_count")] == r.null_count
