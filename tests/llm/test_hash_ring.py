from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from vitrine.llm.hash_ring import place_on_ring, planned_runs, ring_points, sharded_documents


def placed(df, shards, **options):
    return place_on_ring(df, "id", shards, **options).collect()


def check(rows, shards, slack=0.0):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    loads = [len(slots[s]) for s in range(shards)]
    assert max(loads) <= -(-len(rows) * (1 + slack) // shards)
    assert slack or max(loads) - min(loads) <= 1


def test_loads_are_equal_with_hot_and_missing_keys(spark):
    rows = [(i % 700 if i < 1400 else 7 if i < 2100 else None, i) for i in range(2803)]
    df = spark.createDataFrame(rows, "id long, slot long").repartition(5)
    df = df.withColumnRenamed("slot", "n").selectExpr("*", "'x' AS shard", "'y' AS begin")
    found = placed(df, 8)
    check(found, 8)
    assert sorted(r.n for r in found) == list(range(2803))
    check(placed(df, 3, slack=0.2), 3, 0.2)
    assert placed(df.limit(0), 8) == []
    check(placed(df.limit(3), 8), 8)


def test_one_more_shard_moves_few_rows(spark):
    df = spark.range(20_000)
    eight, nine = ({r.id: r.shard for r in placed(df, n)} for n in (8, 9))
    moved = sum(eight[i] != nine[i] for i in eight)
    assert moved < 20_000 / 3  # at least a ninth must move; taking remainders of hashes would move eight ninths


def test_plan_matches_row_by_row_placement():
    _, owners = ring_points(4, 5)
    counts = {p: (p * 7) % 11 for p in range(20)}
    total = sum(counts.values())
    room = [total // 4 + (s < total % 4) for s in range(4)]
    went = {(p, k): shard for p, begin, end, shard, _ in planned_runs(counts, owners, room) for k in range(begin, end)}
    left, expected = list(room), {}
    for step in range(20):
        for p in range(20):
            for k in range(counts[p]):
                shard = owners[(p + step) % 20]
                if (p, k) not in expected and left[shard]:
                    expected[p, k] = shard
                    left[shard] -= 1
    assert went == expected


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_documents_are_dealt_whole(spark, request, which):
    source = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()
    found = sharded_documents(spark, source).collect()
    check(found, 8)
    data = [(r.doc_id, (r.text or "").encode()) for r in docs]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in data)
