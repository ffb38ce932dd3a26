from __future__ import annotations

import random

from pyspark.sql import functions as F

from vitrine.llm.quality_rules import document_quality, judge_documents, text_statistics


def statistics_by_definition(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").encode().split(b"\n")]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(1 for i, x in enumerate(lines) if x.split() and x in lines[:i]), len(covered))


def test_statistics_match_their_definitions():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "été\xa0où # <b>", "a b c a b c a b", "x\nx\n\n\nx y\nx", "a a a a a"]
    texts += ["".join(rng.choice("ab é\n#\x1c") for _ in range(rng.randrange(120))) for _ in range(200)]
    for text in texts:
        assert text_statistics(text)[:5] == statistics_by_definition(text), text


def test_outliers_are_rejected_and_ordinary_documents_kept(make_docs):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, prose(rng.randrange(60, 400)), "en", "hot" if i % 3 else "rare") for i in range(600)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(100).split()), "en", "hot") for i in range(60)]
    odd = [(None, None, None, None), (2001, "", "en", None), (2002, "short", None, "hot"), rows[0], rows[0]]
    judged = judge_documents(make_docs(rows + junk + odd)).select("doc_id", "quality.kept", "quality.base_failed").collect()
    kept = {r.doc_id for r in judged if r.kept}
    assert len(judged) == len(rows) + len(junk) + len(odd)
    assert kept == {r[0] for r in rows}
    assert {r.doc_id for r in judged if r.base_failed} == {None, 2001, 2002}


def test_tables_of_few_documents_are_judged(make_docs):
    rows = [(1, " ".join(map(str, range(60)))), (2, "a b c " * 30)]
    found = {r.doc_id: r for r in judge_documents(make_docs(rows)).select("doc_id", "quality.*").collect()}
    assert found[1].kept and found[1].distance < 1e-9 and not found[2].kept
    assert [r.distance for r in judge_documents(make_docs(rows[1:])).select("quality.*").collect()] == [None]
    assert judge_documents(make_docs([])).count() == 0


def test_small_groups_have_estimates_of_their_own(make_docs):
    rng = random.Random(7)
    # Words made up for the test: one source writes with far longer words than the others.
    words = {s: ["".join(rng.choices("abcdefgh", k=rng.randrange(*size))) for _ in range(2000)] for s, size in (("web", (3, 7)), ("law", (14, 22)))}
    rows = [(i, " ".join(rng.choices(words[s], k=200)), "en", s) for i in range(460) for s in ["law" if i % 23 == 0 else "web"]]
    docs = make_docs(rows).withColumn("quality", F.lit(1)).withColumn("base_failed", F.lit(2))
    judged = judge_documents(docs, name="verdict").select("source", "quality", "verdict.kept", "verdict.distance").collect()
    alone = {r.doc_id: r.quality.distance for r in judge_documents(make_docs(rows), keys=()).select("doc_id", "quality").collect()}
    law = [r.distance for r in judged if r.source == "law"]
    assert len(law) == 20 and max(law) < 0.8 * min(alone[i] for i in range(0, 460, 23))
    assert all(r.kept for r in judged if r.source == "web") and all(r.quality == 1 for r in judged)


def test_every_document_gets_a_verdict(spark, sf0001):
    result = document_quality(spark, sf0001)
    assert result.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
