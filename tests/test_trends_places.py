"""Subtotals, change points, review terms and places against SQL statements and brute force."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tests.oracle import assert_matches
from vitrine.plans import places, reviews, trends

CASES = [
    (trends.sales_cube, trends.SALES_CUBE_SQL),
    (reviews.review_complaint_terms, reviews.REVIEW_COMPLAINT_TERMS_SQL),
    (places.address_repair, places.ADDRESS_REPAIR_SQL),
    (places.local_supply_gaps, places.LOCAL_SUPPLY_GAPS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_matches(job(spark, source_dir), source_dir, sql)


def cut_by_brute_force(counts):
    n, tried = len(counts), []
    for k in range(n):
        for starts in combinations(range(1, n), k):
            bounds = [0, *starts, n]
            cost = 0.0
            for a, b in zip(bounds, bounds[1:]):
                orders = sum(counts[a:b])
                cost += 3 * math.log(n) - (2 * orders * math.log(orders / (b - a)) if orders else 0)
            tried.append((round(cost, 6), k, starts, bounds))
    bounds = min(tried)[3]
    return [(a, b - 1) for a, b in zip(bounds, bounds[1:])]


def test_cheapest_cut_matches_brute_force():
    rng = random.Random(5)
    series = [[0] * 6, [3], [4, 4, 4, 30, 31, 29, 4, 5], [9, 0, 0, 9]]
    series += [[rng.choice([0, 1, 20, 25]) for _ in range(9)] for _ in range(15)]
    for counts in series:
        assert trends.level_segments(np.array(counts)) == cut_by_brute_force(counts)


def test_segments_cover_every_category(spark, sf001):
    rows = trends.category_change_points(spark, sf001).collect()
    by_category = {}
    for r in sorted(rows, key=lambda r: (r.category, r.start_day)):
        by_category.setdefault(r.category, []).append(r)
    spans = {(found[0].start_day, found[-1].end_day) for found in by_category.values()}
    assert len(spans) == 1 and len(by_category) > 20
    for found in by_category.values():
        assert all((b.start_day - a.end_day).days == 1 for a, b in zip(found, found[1:]))
        assert all(math.isclose(r.orders, r.mean_daily_orders * ((r.end_day - r.start_day).days + 1)) for r in found)
    daily = trends.sold_lines(spark, sf001).select("category", "order_id").distinct().count()
    assert sum(r.orders for r in rows) == daily
