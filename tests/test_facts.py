"""Order facts and the order-level reports, against independent DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from vitrine.plans import facts

CASES = [
    (facts.fact_orders_build, facts.FACT_ORDERS_SQL),
    (facts.season_flags, facts.SEASON_FLAGS_SQL),
    (facts.payday_flags, facts.PAYDAY_FLAGS_SQL),
    (facts.order_time_span, facts.ORDER_TIME_SPAN_SQL),
    (facts.orders_by_period, facts.ORDERS_BY_PERIOD_SQL),
    (facts.order_status_share, facts.ORDER_STATUS_SHARE_SQL),
    (facts.delivery_kpis, facts.DELIVERY_KPIS_SQL),
    (facts.delivery_outcomes, facts.DELIVERY_OUTCOMES_SQL),
    (facts.order_status_audit, facts.ORDER_STATUS_AUDIT_SQL),
    (facts.orphan_order_lines, facts.ORPHAN_ORDER_LINES_SQL),
    (facts.payment_summary, facts.PAYMENT_SUMMARY_SQL),
    (facts.seller_delivery_performance, facts.SELLER_DELIVERY_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_odd_rows_match_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_results_do_not_depend_on_partition_count(spark, sf001, partitions):
    base = sorted(facts.fact_orders_build(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = sorted(facts.fact_orders_frame(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base
