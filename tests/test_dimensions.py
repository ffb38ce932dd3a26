"""Dimension builders and category reports."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from vitrine.plans import dimensions as dims
from vitrine.sources.store import TableStore

CASES = [
    (dims.state_dimension, dims.STATE_DIMENSION_SQL),
    (dims.category_dimension, dims.CATEGORY_DIMENSION_SQL),
    (dims.product_dimension, dims.PRODUCT_DIMENSION_SQL),
    (dims.geolocation_dimension, dims.GEOLOCATION_DIMENSION_SQL),
    (dims.product_category_share, dims.PRODUCT_CATEGORY_SHARE_SQL),
    (dims.top_product_categories, dims.TOP_PRODUCT_CATEGORIES_SQL),
    (dims.missing_category_keys, dims.MISSING_CATEGORY_KEYS_SQL),
    (dims.unknown_category_sales, dims.UNKNOWN_CATEGORY_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def _first_reviews_pandas(source_dir):
    pdf = pq.read_table(os.path.join(source_dir, "order_reviews.parquet")).to_pandas()
    return pdf.drop_duplicates("review_id", keep="first")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_review_dimension_keeps_first_stored_row(spark, request, which):
    source_dir = request.getfixturevalue(which)
    got = dims.review_dimension(spark, source_dir)
    exp = _first_reviews_pandas(source_dir)
    rows = {r.review_id: r for r in got.collect()}
    assert len(rows) == len(exp) == got.count()
    for rec in exp.itertuples(index=False):
        r = rows[rec.review_id]
        assert r.order_id == rec.order_id
        assert r.review_comment_message == (None if rec.review_comment_message is None
                                            else rec.review_comment_message)
    log = TableStore.for_source(spark, source_dir).read_log() \
        .where(F.col("job") == "review_dimension").orderBy(F.col("logged_at").desc()).first()
    total = pq.read_metadata(os.path.join(source_dir, "order_reviews.parquet")).num_rows
    assert log.value == total - len(exp)


def test_product_dimension_logs_replacements(spark, sf001):
    dims.product_dimension(spark, sf001)
    log = TableStore.for_source(spark, sf001).read_log() \
        .where(F.col("job") == "product_dimension").orderBy(F.col("logged_at").desc()).first()
    pdf = pq.read_table(os.path.join(sf001, "catalog_products.parquet")).to_pandas()
    assert log.value == pdf["product_category_name"].isna().sum()


def test_state_tiers_and_density(spark):
    from vitrine.operators.cleaning import enrich_states
    rows = [("AA", 10, 50.0, 5.0), ("BB", 10, 30.0, None), ("CC", 10, 20.0, 0.0),
            ("DD", 10, 19.99, 2.0), ("SP", 10, None, 1.0)]
    df = spark.createDataFrame(rows, "state_code STRING, population_2017 BIGINT, "
                                     "gdp_per_capita_2017 DOUBLE, area_km2 DOUBLE")
    got = {r.state_code: r for r in enrich_states(df).collect()}
    assert [got[k].economic_tier for k in ("AA", "BB", "CC", "DD", "SP")] == \
        ["High", "Upper-Middle", "Middle", "Lower-Middle", None]
    assert got["AA"].population_density == 2.0
    assert got["BB"].population_density is None and got["CC"].population_density is None
    assert got["SP"].is_major_metro == 1 and got["AA"].is_major_metro == 0
