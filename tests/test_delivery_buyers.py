"""Delivery operations and buyer jobs against their SQL statements."""

from __future__ import annotations

import random

import pytest

from tests.oracle import assert_matches, duck_rows
from vitrine.operators.ranking import band_edges
from vitrine.plans import buyers, delivery

CASES = [
    (delivery.order_backlog, delivery.ORDER_BACKLOG_SQL),
    (delivery.late_delivery_causes, delivery.LATE_DELIVERY_CAUSES_SQL),
    (delivery.delivery_survival_curve, delivery.DELIVERY_SURVIVAL_CURVE_SQL),
    (buyers.buyer_segments, buyers.BUYER_SEGMENTS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_matches(job(spark, source_dir), source_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_buyers_of_any_period_are_close(spark, request, which):
    source_dir = request.getfixturevalue(which)
    _, rows = duck_rows(source_dir, buyers.BUYERS_ANY_PERIOD_SQL)
    found = {r[:2]: r[2:] for r in buyers.buyers_any_period(spark, source_dir).collect()}
    assert len(found) == len(rows)
    for first, last, orders, exact in rows:
        got_orders, estimate = found[first, last]
        assert got_orders == orders and abs(estimate - exact) <= max(50, exact / 20) and (exact or not estimate)


def test_summaries_of_several_loads_unite(spark, sf0001):
    orders = buyers.buyer_orders(spark, sf0001)
    early = orders.where("order_purchase_timestamp < '2017-11-20'")
    late = orders.where("order_purchase_timestamp >= '2017-11-20'")
    both = buyers.month_summaries(early).union(buyers.month_summaries(late))
    assert sorted(buyers.buyers_by_period(both).collect()) == sorted(buyers.buyers_by_period(buyers.month_summaries(orders)).collect())


def test_bands_match_ranks(spark):
    rng = random.Random(3)
    for values in ([rng.randrange(50) for _ in range(997)], [7] * 20, [1, 2], [], [1.5, None, 2.5, 2.5, 9.0, 9.5]):
        edges = band_edges(spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "v double"), "v", 5)
        known = [v for v in values if v is not None]
        for v in known:
            assert sum(v >= e for e in edges) == 5 * sum(w < v for w in known) // len(known)
