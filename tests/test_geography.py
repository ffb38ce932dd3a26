"""Zip geography jobs, city folding and geolocation duplicate classes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_matches
from vitrine.functions.text import fold_text, fold_text_py
from vitrine.plans import geography as geo

CASES = [
    (geo.zip_prefix_coverage, geo.ZIP_PREFIX_COVERAGE_SQL),
    (geo.metro_coverage, geo.METRO_COVERAGE_SQL),
    (geo.zip_summary, geo.ZIP_SUMMARY_SQL),
    (geo.busiest_zip_prefixes, geo.BUSIEST_ZIP_PREFIXES_SQL),
    (geo.distinct_zip_union, geo.DISTINCT_ZIP_UNION_SQL),
    (geo.zip_key_overlap, geo.ZIP_KEY_OVERLAP_SQL),
    (geo.top_customer_states, geo.TOP_CUSTOMER_STATES_SQL),
    (geo.geolocation_duplicate_classes, geo.GEOLOCATION_DUPLICATE_CLASSES_SQL),
    (geo.duplicate_class_totals, geo.DUPLICATE_CLASS_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_city_fold_matches_python(spark, sf001):
    got = {r.city: r.folded for r in geo.city_name_fold(spark, sf001).collect()}
    cities = set(pq.read_table(os.path.join(sf001, "zip_geo.parquet"),
                               columns=["geolocation_city"]).column(0).to_pylist())
    assert set(got) == cities
    for city in cities:
        assert got[city] == fold_text_py(city)


def test_fold_edge_cases(spark):
    # made-up spellings covering accents, case, blanks, punctuation and letters without an ASCII base
    words = ["São Paulo", "sao paulo", "SÃO PAULO ", "d'Ávila", "Straße", "Øresund", "naïve café",
             "é", "ǅemal", "mogi-guaçu / sp", "emoji 🎉 city", ""]
    df = spark.createDataFrame([(w,) for w in words], "w STRING")
    got = [r.f for r in df.select(fold_text("w").alias("f")).collect()]
    assert got == [fold_text_py(w) for w in words]
    again = spark.createDataFrame([(g,) for g in got], "w STRING")
    assert [r.f for r in again.select(fold_text("w").alias("f")).collect()] == got


def test_zip_summary_ties_and_seller_only(spark):
    from vitrine.operators.joins import zip_counts
    customers = spark.createDataFrame(
        [("c1", 100, "SP"), ("c2", 100, "RJ"), ("c3", 200, "MG")],
        "customer_id STRING, customer_zip_code_prefix INT, customer_state STRING")
    sellers = spark.createDataFrame(
        [("s1", 300, "PR"), ("s2", 200, "SP")],
        "seller_id STRING, seller_zip_code_prefix INT, seller_state STRING")
    got = {r.zip_code_prefix: r for r in zip_counts(customers, sellers).collect()}
    assert got[100].state == "RJ" and got[100].customer_count == 2
    assert got[300].state == "PR" and got[300].customer_count == 0 and got[300].seller_count == 1
    assert got[200].state == "MG" and got[200].total_entities == 2


def test_metro_range_edges(spark):
    from vitrine.operators.joins import metro_coverage
    customers = spark.createDataFrame([("a", 19999), ("b", 20000)],
                                      "customer_id STRING, customer_zip_code_prefix INT")
    sellers = spark.createDataFrame([], "seller_id STRING, seller_zip_code_prefix INT")
    got = {r.metro: r for r in metro_coverage(spark, customers, sellers).collect()}
    assert got["metro_sp"].customer_count == 1 and got["metro_rj"].customer_count == 1
    assert got["metro_mg"].zip_count == 0


def test_distinct_buyers_approx_error(spark, sf001):
    import duckdb
    got = {r.customer_state: r for r in geo.distinct_buyers_approx(spark, sf001).collect()}
    path = os.path.join(sf001, "shoppers.parquet")
    exact = dict(duckdb.sql(f"SELECT customer_state, count(DISTINCT customer_unique_id) "
                            f"FROM '{path}' GROUP BY 1").fetchall())
    for state, n in exact.items():
        est = got[state].buyers_approx
        assert abs(est - n) <= (0.05 * n if n >= 1000 else 50)
