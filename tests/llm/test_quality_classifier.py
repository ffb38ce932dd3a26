from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vitrine.llm.quality_classifier import Features, document_quality_scores, quality_score, train


def test_features_are_the_distinct_ngrams():
    features = Features()
    assert len(features.of("")) == len(features.of(None)) == 0
    assert sorted(features.of("aaaa aaaa")) == sorted(set(features.of("AAAA \n aaaa").tolist()))
    assert len(features.of("aaaa")) == 4


def test_held_out_texts_are_told_apart(spark, make_docs):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(i, " ".join(word() + ("!!" if i % 4 == 0 else "") for _ in range(rng.randrange(1, 60)))) for i in range(400)]
    docs = make_docs([*rows, (None, None), (900, None), (901, ""), rows[1]])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows] + [(None, 1), (5, None), (901, 1)],
                                   "doc_id long, quality int")
    model = train(docs, labels, F.col("doc_id") < 300)
    found = docs.select("doc_id", quality_score(model)(F.col("text")).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in found) and len(found) == 404
    right = [(r.p >= 0.7) == (r.doc_id % 4 > 0) for r in found if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert sum(right) >= 0.95 * len(right)


def test_without_labels_every_text_gets_the_same_score(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = make_docs([(1, "a"), (2, None)])
    model = train(docs, labels, F.lit(True))
    assert {r[0] for r in docs.select(quality_score(model)(F.col("text"))).collect()} == {0.5}


def test_labels_of_held_out_documents(spark, sf0001):
    scores = document_quality_scores(spark, sf0001)
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    found = scores.join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.8 * len(found)


def test_the_model_is_fitted_by_a_task(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "good words here" if i % 2 else "bad $$$ text") for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS quality")
    monkeypatch.setattr("vitrine.llm.quality_classifier._calibrate", None)  # holds for the driver only
    model = train(docs, labels, F.lit(True))
    assert model.probability(Features().of("good words here")) > 0.8 > 0.2 > model.probability(Features().of("bad $$$ text"))
    assert train(docs, labels, F.lit(False)).probability(Features().of("good")) == pytest.approx(0.5)
