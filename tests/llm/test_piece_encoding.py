from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from vitrine.llm.piece_encoding import (
    Pieces, decode, decode_texts, encode_texts, encoded_documents, normalized, product, read_model, spellings,
)


def score(pieces, ids):
    by_id = {i: s for s, i in pieces.found.values()}
    return sum(by_id.get(i, 0) for i in ids)


def test_chunks_give_the_best_path_of_the_whole_text(make_docs):
    rng = random.Random(6)
    texts = ["", None, "a", "  two  spaces ", "naïve 漢字 🙂 x" * 9] + [
        "".join(rng.choice(["the", "ing", " ", "é", "\n", "con", "tion", "zz"]) for _ in range(60)) for _ in range(12)]
    model = read_model()
    pieces, spelled = Pieces(model), spellings(model)
    parts = defaultdict(list)
    for r in encode_texts(make_docs(list(enumerate(texts))), model, chunk=23).orderBy("doc_id", "part").collect():
        parts[r.doc_id] += r.ids
    for i, text in enumerate(texts):
        whole = pieces.trace(normalized(text or ""), 0, 0)
        assert decode(parts[i], spelled) == (text or "")
        assert score(pieces, parts[i]) == pytest.approx(score(pieces, whole))
        assert list(pieces.encode([normalized(text or "")])[0]) == whole


def test_many_words_are_searched_together_as_one_by_one(monkeypatch):
    rng, pieces = random.Random(9), Pieces(read_model())
    parts = ["the", "ing", "é", "\n", "con", "tion", "z", "漢", "🙂", ",", "▁", "\ud800", "\x00", "a" * 30]
    words = sorted({"".join(rng.choice(parts) for _ in range(rng.randrange(1, 9))) for _ in range(3000)})
    expected = [pieces.trace(w, 0, 0) for w in words]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in pieces.trace_words(words)] == expected
    # Texts of new words need no search of their own for each word.
    searched = []
    monkeypatch.setattr(pieces, "trace", lambda *a: searched.append(a))
    pieces.encode([normalized(w) for w in words if len(w) < 60])
    assert not searched


def test_matrices_combine_in_any_order():
    rng = np.random.default_rng(3)
    a, b, c = (rng.normal(size=(5, 5)) for _ in range(3))
    assert np.allclose(product(product(a, b), c), product(a, product(b, c)))


def test_ids_of_short_long_and_repeated_rows_become_texts_again(make_docs):
    rows = [(1, "naïve 漢字 🙂 x" * 9), (1, "naïve 漢字 🙂 x" * 9), (2, "  two  spaces "), (3, ""), (None, "no id " * 20), (None, "another " * 20)]
    model = read_model()
    found = decode_texts(encode_texts(make_docs(rows), model, chunk=23), model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((k or 0, t) for k, t in rows)


def test_matrices_hold_the_best_scores_from_every_entry():
    pieces, rng = Pieces(read_model()), random.Random(1)
    for size in (5, 40, 90):
        text = normalized("".join(rng.choice(["the", " ", "ing", "  ", "é", "tion"]) for _ in range(60)))[:size + pieces.longest - 1]
        found = pieces.matrix(text, size)
        for entry in range(pieces.longest):
            scores = pieces.search(text, size, entry)[0][max(size, entry):][:pieces.longest]
            assert found[entry, max(0, entry - size):][:len(scores)] == pytest.approx(scores)


def test_documents_decode_to_their_texts(spark, sf0001):
    spelled, parts, texts = spellings(read_model()), defaultdict(list), defaultdict(str)
    for r in encoded_documents(spark, sf0001).orderBy("doc_id", "part").collect():
        parts[r.doc_id] += r.ids
        texts[r.doc_id] += r.text
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert all(decode(parts[r.doc_id], spelled) == (r.text or "") for r in docs)
    assert all(texts[r.doc_id] == (r.text or "") for r in docs)
