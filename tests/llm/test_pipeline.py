from __future__ import annotations

import corpus_pipeline
from vitrine.llm.common import stored


def test_stages_work_on_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, docs, sf0001), "stage")
        assert left.dtypes == docs.dtypes
        assert left.join(docs, "doc_id", "left_anti").count() == 0
        docs = left
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] >= 0.6 * sizes[0] and sizes[1] < sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_odd_rows_pass_all_stages(spark, make_docs, sf0001):
    docs = make_docs([(None, None), (1, ""), (2, "a b c " * 40), (3, "some words " * 3), (3, "some words " * 3)])
    for _, stage in corpus_pipeline.STAGES[2:-1]:
        docs = stage(spark, docs, sf0001)
    assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, 1, 2, 3]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() == 4
    for _, stage in corpus_pipeline.STAGES[:2]:
        stage(spark, docs, sf0001).count()


def test_near_copies_from_a_similarity_of_four_fifths_on_are_removed(spark, make_docs, sf0001):
    words = [f"w{i}" for i in range(104)]  # 100 shingles; each changed end word costs one on either side
    near, apart = words[:94] + [f"x{i}" for i in range(10)], words[:89] + [f"y{i}" for i in range(15)]
    sets = [{tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in (words, near, apart)]
    assert 0.80 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85 and len(sets[0] & sets[2]) / len(sets[0] | sets[2]) < 0.8
    docs = make_docs([(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(apart))])
    assert sorted(r.doc_id for r in corpus_pipeline.near_duplicate_groups(spark, docs, sf0001).collect()) == [1, 3]


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark, make_docs, sf0001):
    one, two, three = ("red green blue " * 5, "north south east west " * 4, "spring summer autumn winter " * 4)
    rows = [(None, one), (7, one), (7, one), (5, one), (None, two), (None, two), (8, three), (8, "another text"), (9, ""), (9, ""), (None, None)]
    left = corpus_pipeline.near_duplicate_groups(spark, make_docs(rows), sf0001).collect()
    expected = [(5, one), (None, two), (8, three), (8, "another text"), (9, ""), (None, None)]
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == sorted((k or 0, t or "") for k, t in expected)


def test_classifier_stage_removes_what_the_operator_marks_as_bad(monkeypatch, spark, make_docs, sf0001):
    monkeypatch.setattr(corpus_pipeline, "train", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "quality_score", lambda _: lambda text: text.cast("double"))
    docs = make_docs([(1, "0.4"), (2, "0.6"), (3, "0.7"), (4, "0.9")])
    assert sorted(r.doc_id for r in corpus_pipeline.quality_classifier(spark, docs, sf0001).collect()) == [3, 4]
