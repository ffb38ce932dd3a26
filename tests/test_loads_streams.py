"""Constraint counts, idempotent appends, CSV round trip, streaming counters, forecast."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from vitrine.operators import cleaning
from vitrine.plans import forecast, loads, significance
from vitrine.plans.facts import fact_orders_frame
from vitrine.streaming.daily_orders import DailyOrdersStream, daily_orders_stream


def test_constraint_violations_match_sql(spark, sf001):
    assert_matches(loads.constraint_violations(spark, sf001), sf001, loads.CONSTRAINT_VIOLATIONS_SQL)


def test_constraint_violations_odd(spark, odd_dir):
    assert_matches(loads.constraint_violations(spark, odd_dir), odd_dir, loads.CONSTRAINT_VIOLATIONS_SQL)


def test_append_batches_by_name_and_idempotent(spark, sf001):
    out = {r.batch: r for r in loads.fact_orders_append(spark, sf001).collect()}
    facts = fact_orders_frame(spark, sf001)
    n = facts.count()
    assert out[2].total_rows == n == out[1].appended_rows + out[2].appended_rows
    assert out[1].total_rows == out[1].appended_rows
    path = tempfile.mkdtemp(prefix="append-", dir=os.environ.get("TMPDIR", "/tmp"))
    table = loads.BatchedTable(spark, os.path.join(path, "t"), list(cleaning.FACT_ORDER_COLUMNS))
    first = facts.where(F.col("order_status") == "delivered")
    table.append(1, first.select(*reversed(cleaning.FACT_ORDER_COLUMNS)))
    table.append(1, first)  # retried batch replaces, never duplicates
    table.append(2, facts.where(F.col("order_status") != "delivered"))
    back = table.read()
    assert back.count() == n
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_csv_round_trip_is_exact(spark, request, which):
    source_dir = request.getfixturevalue(which)
    from vitrine.plans.dimensions import review_frame
    from vitrine.sources.raw import read_raw_ordered
    back = loads.csv_round_trip(spark, source_dir)
    orig = review_frame(read_raw_ordered(spark, source_dir, "order_reviews")).select(
        "review_id", "review_comment_message")
    assert back.count() == orig.count()
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    assert back.where(F.col("review_comment_message") == "").count() == 0
    again = loads.csv_round_trip(spark, source_dir)  # leaves the first result readable
    assert back.exceptAll(again).count() == 0 == again.exceptAll(back).count()


def test_stream_matches_batch_with_late_and_repeated_rows(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "shop_orders.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    n = table.num_rows
    # arrival order is shuffled by date so that old dates keep arriving late; the last
    # chunk repeats earlier rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    chunks = [order[k::5] for k in range(5)] + [order[: n // 10]]
    for k, idx in enumerate(chunks):
        pq.write_table(table.take(pa.array(idx)), os.path.join(folder, f"shop_orders_{k:02d}.parquet"))
    root = tempfile.mkdtemp(prefix="stream-state-")
    job = DailyOrdersStream(spark, os.path.join(folder, "shop_orders*.parquet"), root, 1)
    job.run_available()
    got = {r.purchase_date: (r.rows, r.orders) for r in job.result().collect()}
    pattern = os.path.join(folder, "*.parquet")
    exp = duckdb.sql(f"""
        SELECT d, count(*), count(DISTINCT order_id) FROM (
          SELECT CAST(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS d, order_id
          FROM read_parquet('{pattern}')
          WHERE regexp_full_match(order_purchase_timestamp, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}'))
        WHERE d IS NOT NULL GROUP BY d""").fetchall()
    assert got == {d: (r, o) for d, r, o in exp}
    # resuming with nothing new changes nothing; a new file is counted once
    job.run_available()
    assert {r.purchase_date: (r.rows, r.orders) for r in job.result().collect()} == got
    pq.write_table(table.take(pa.array(chunks[0][:50])), os.path.join(folder, "shop_orders_99.parquet"))
    earlier = job.result()
    job.run_available()
    assert {r.purchase_date: (r.rows, r.orders) for r in earlier.collect()} == got
    after = {r.purchase_date: (r.rows, r.orders) for r in job.result().collect()}
    assert sum(v[0] for v in after.values()) == sum(v[0] for v in got.values()) + 50
    assert sum(v[1] for v in after.values()) == sum(v[1] for v in got.values())


def test_stream_query_entry(spark, sf0001):
    df = daily_orders_stream(spark, sf0001)
    assert df.columns == ["purchase_date", "rows", "orders"]
    assert df.count() > 0


def test_forecast_beats_training_mean(spark, sf001):
    pdf = forecast.daily_order_forecast(spark, sf001).toPandas()
    assert len(pdf) == 774 and set(pdf.split) == {"train", "test"}
    train, test = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
    model_mae = (test.daily_orders - test.predicted).abs().mean()
    naive_mae = (test.daily_orders - train.daily_orders.mean()).abs().mean()
    assert model_mae < naive_mae


def test_calendar_effect_report(spark, sf001):
    rep = significance.calendar_effect_report(spark, sf001)
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert {"payday_lift", "calendar_lift", "month_day_profile", "month_end_test",
            "mid_month_test", "flag_tests", "focal_contrasts"} <= sections
