from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from vitrine.llm.components import components
from vitrine.llm.near_duplicates import near_duplicate_documents, near_duplicates
from vitrine.llm.shingles import fast_similarity_sketch, mix


def groups_by_brute_force(docs, percent=85):
    sets = {}
    for key, text in docs:
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        sets[key] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    first = {key: key for key in sets}

    def root(x):
        while first[x] != x:
            x = first[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = root(a), root(b)
            first[max(a, b)] = min(a, b)
    return {key: (len(items), root(key)) for key, items in sets.items()}


def as_found(df):
    return {r[0]: (r[1], r[2]) for r in df.collect()}


def test_sketch_agreement_estimates_similarity():
    items = mix(np.arange(2000, dtype=np.uint64))
    sketches = [fast_similarity_sketch(x, 125) for x in (items[:1000], items[200:1200])]
    assert abs((sketches[0] == sketches[1]).mean() - 800 / 1200) < 0.15
    for n in (1, 2, 30):  # small sets need more rounds, and every value is still filled
        assert fast_similarity_sketch(items[:n], 125).max() < np.iinfo(np.uint64).max


def test_groups_match_brute_force_with_chains_and_odd_rows(make_docs):
    rng = random.Random(11)
    words = [str(x) for x in range(5000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 80)))) for i in range(120)]
    chain = rng.choices(words, k=120)  # each version changes another word, so only neighbours are near
    for step in range(30):
        chain[4 * step] = "changed"
        rows.append((500 + step, " ".join(chain)))
    rows += [(700 + i, rows[3][1].upper()) for i in range(40)] + [(800, ""), (801, None), (802, " \n"), (803, "x"), (804, "X ")]
    expected = groups_by_brute_force(rows)
    assert as_found(near_duplicates(make_docs(rows), block=7)) == expected
    assert len({c for n, c in expected.values() if n}) < len(rows) - 60


def test_missing_ids_and_repeated_rows(make_docs):
    text = "one two three four five six"
    rows = near_duplicates(make_docs([(None, text), (7, text), (7, text), (9, "other"), (None, "alone")])).collect()
    assert sorted((r.id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (0, 7, False), (7, 7, True), (7, 7, True), (9, 9, True)]
    assert near_duplicates(make_docs([])).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 101: 100}


def test_documents_match_brute_force(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert as_found(near_duplicate_documents(spark, sf0001)) == groups_by_brute_force(docs)
