from __future__ import annotations

import math
import random

from vitrine.llm.vector_search import nearest_embeddings, top_inner_products, whole_numbers


def by_brute_force(rows, asked, k=10):
    out = []
    for q, v in asked.items():
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in rows if i != q and len(w) == len(v))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_search_matches_brute_force_with_ties_and_small_blocks(spark):
    rng = random.Random(8)
    rows = [(i, [rng.randrange(-4, 5) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, [0] * 6) for i in range(30)] + [(500 + i, [9, 0, 0, 0, 0, 0]) for i in range(40)] + [(600, [1, 2]), (601, [3, 4])]
    df = spark.createDataFrame([(*r, "x") for r in rows] + [(None, [1] * 6, "x"), (700, None, "x")],
                               "vec_id long, vector array<long>, score string")
    found = top_inner_products(df, df.where("vec_id % 10 = 0"), block=64, query_block=20).collect()
    assert sorted(map(tuple, found)) == by_brute_force(rows, {i: v for i, v in rows if i % 10 == 0})
    assert top_inner_products(df.limit(0), df).count() == 0 == top_inner_products(df, df.limit(0)).count()


def test_components_are_scaled_and_unfit_vectors_left_out(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, [None, 1.0]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {r.vec_id: r.vector for r in whole_numbers(df).collect()} == {1: [512, -1], 6: []}


def test_embeddings_match_brute_force(spark, sf0001):
    rows = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    found = sorted(map(tuple, nearest_embeddings(spark, sf0001).collect()))
    assert found == by_brute_force(rows.items(), {i: v for i, v in rows.items() if i % 100 == 0})
