from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pytest

from vitrine.llm.hard_negatives import embedding_negatives, hard_negatives, hilbert_keys


def by_brute_force(rows, anchors, positives=5, negatives=10):
    out = []
    for a, label, v in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, k) for i, k, w in rows if i != a)
        for p, pid in [(-s, i) for s, i, k in scored if k == label][:positives]:
            fit = [(i, -s) for s, i, k in scored if k != label and 30 * p <= -100 * s <= 90 * p]
            out += [(a, pid, rank, i, p, s) for rank, (i, s) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits,dims", [(1, 3), (2, 2), (2, 3), (3, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(bits, dims):
    cells = np.array(list(product(range(1 << bits), repeat=dims)))
    places = hilbert_keys(cells, bits)
    assert len(set(places)) == len(cells)
    path = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_small_blocks_match_brute_force(spark):
    rng = random.Random(13)
    centres = [[rng.randrange(-9, 10) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(3), [c + rng.randrange(-2, 3) for c in rng.choice(centres)]) for i in range(500)]
    rows += [(500 + i, i % 3, [9, 1, 0, 0, 0, 0]) for i in range(60)] + [(600, 1, [0] * 6), (601, 1, [3, 4]), (602, 9, [1] * 6)]
    odd = [(None, 1, [1] * 6), (700, None, [1] * 6), (701, 1, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, label int, v array<long>, block string")
    found = hard_negatives(df, df.where("id % 9 = 0 OR id > 595"), block=50, group=20).collect()
    assert sorted(map(tuple, found)) == by_brute_force(rows, [r for r in rows if r[0] % 9 == 0 or r[0] > 595])
    assert hard_negatives(df.limit(0), df).count() == 0 == hard_negatives(df, df.limit(0)).count()


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_embeddings_match_brute_force(spark, request, which):
    source = request.getfixturevalue(which)
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * float(x)) for x in r.embedding])
            for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()
            if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    found = sorted(map(tuple, embedding_negatives(spark, source).collect()))
    assert found == by_brute_force(rows, [r for r in rows if r[0] % 100 == 0]) and found
