"""Alerts from streams against the same rules over whole tables."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_matches
from vitrine.streaming.overdue_alerts import OVERDUE_ORDER_ALERTS_SQL, OverdueAlerts, overdue_order_alerts


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which):
    source_dir = request.getfixturevalue(which)
    assert_matches(overdue_order_alerts(spark, source_dir), source_dir, OVERDUE_ORDER_ALERTS_SQL)


def test_alerts_follow_extracts_in_any_order(spark, sf0001, tmp_path):
    source, whole = tmp_path / "extracts", tmp_path / "whole"
    source.mkdir()
    whole.mkdir()
    rng = random.Random(4)
    parts = {}
    for name in ("shop_orders", "order_lines"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        places = list(range(len(table)))
        rng.shuffle(places)
        cuts = [places[k::3] for k in range(3)]
        parts[name] = [table.take(pa.array(cut + cuts[0][:20])) for cut in cuts]  # some rows come again
    job = OverdueAlerts(spark, str(source), str(tmp_path / "state"), 1)
    for k in range(3):
        for name, tables in parts.items():
            pq.write_table(tables[k], source / f"{name}_{k}.parquet")
            pq.write_table(pa.concat_tables(tables[:k + 1]), whole / f"{name}.parquet")
        job.run_available()
        assert_matches(job.current(), str(whole), OVERDUE_ORDER_ALERTS_SQL)
    before = job.current()
    job.run_available()  # nothing new
    assert sorted(before.collect(), key=str) == sorted(job.current().collect(), key=str)
