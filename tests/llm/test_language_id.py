from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.llm.language_id import codewords, document_languages, predict_language, train


def test_codewords_differ_in_several_bits():
    for n in (2, 3, 4, 6, 7, 30):
        code = codewords(n)
        distance = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert min(distance) >= (1 if n == 2 else 2 if n == 3 else 3)


def test_texts_without_letters_are_undetermined(make_docs):
    rows = [(i, t, y, "x") for i, (t, y) in enumerate([("the cat and the dog", "en"), ("le chat et la souris", "fr")] * 10)]
    odd = [(50, None, "en", "x"), (51, "", "fr", "x"), (52, "12 - 3", "en", "x"), (None, "the dog", None, "x"), (53, "la souris", None, "x")]
    docs = make_docs([*rows, *odd])
    found = docs.select("doc_id", predict_language(train(docs, F.lit(True)))(F.col("text")).alias("p")).select("doc_id", "p.*")
    langs = {r.doc_id: r.lang_pred for r in found.collect() if r.doc_id is None or r.doc_id >= 50}
    assert langs == {50: "und", 51: "und", 52: "und", None: "en", 53: "fr"}
    assert {r.lang_pred for r in docs.select(predict_language(train(docs, F.lit(False)))(F.col("text")).alias("p")).select("p.*").collect()} == {"und"}


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).where("held_out AND lang_pred <> 'und'").join(docs, "doc_id").where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
