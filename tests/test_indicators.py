"""Indicator payload ingest and the daily indicator dimension."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from vitrine.operators import timeseries as ts
from vitrine.plans import indicators as ind
from vitrine.sources import series as payloads_io

CASES = [
    (ind.series_json_ingest, ind.SERIES_JSON_INGEST_SQL),
    (ind.series_date_continuity, ind.SERIES_DATE_CONTINUITY_SQL),
    (ind.indicator_dimension, ind.INDICATOR_DIMENSION_SQL),
    (ind.indicator_head_tail, ind.INDICATOR_HEAD_TAIL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql, rel=1e-9)


def test_odd_rows_dimension(spark, odd_dir):
    assert_matches(ind.indicator_dimension(spark, odd_dir), odd_dir, ind.INDICATOR_DIMENSION_SQL)


def test_payload_edge_cases(spark):
    rows = [("s", '[{"data": "04/09/2016", "valor": "3.2"}, {"data": "05/09/2016", "valor": "x"},'
                  ' {"data": "31/02/2017", "valor": "1"}, {"data": "06/09/2016", "valor": "-"},'
                  ' {"data": "4/9/2016", "valor": "2"}, {"data": "07/09/2016", "valor": ""}]'),
            ("s", "[]")]
    payloads = spark.createDataFrame(rows, "series STRING, payload STRING")
    got = payloads_io.observations(payloads).collect()
    assert [(r.series, r.date, r.value) for r in got] == [("s", dt.date(2016, 9, 4), 3.2)]
    dropped = payloads_io.payload_elements(payloads).agg(payloads_io.invalid_count()).first()[0]
    assert dropped == 5


def test_fill_rules_match_pandas(spark):
    import pandas as pd
    values = [None, 1.0, None, None, 4.0, None]
    days = [dt.date(2020, 1, d) for d in range(1, 7)]
    df = spark.createDataFrame([("s", d, v) for d, v in zip(days, values)],
                               "series STRING, date DATE, value DOUBLE")
    ff = [r.v for r in df.withColumn("v", ts.forward_fill(df)).orderBy("date").collect()]
    assert ff == [None if pd.isna(x) else x for x in pd.Series(values).ffill().tolist()]
    interp = [r.value for r in ts.interpolate_fill(df).orderBy("date").collect()]
    assert interp == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = [r.date for r in ind.indicator_sample(spark, sf001).collect()]
    b = [r.date for r in ind.indicator_sample(spark, sf001).collect()]
    assert a == b and len(a) == 10 and len(set(a)) == 10 and a == sorted(a)
    other = [r.date for r in ind.indicator_sample(spark, sf001, seed=5).collect()]
    assert other != a


def test_ingest_logs_dropped(spark, sf001):
    from vitrine.sources.store import TableStore
    ind.series_json_ingest(spark, sf001)
    log = TableStore.for_source(spark, sf001).read_log().where(F.col("job") == "series_json_ingest")
    assert log.orderBy(F.col("logged_at").desc()).first().value >= 1
