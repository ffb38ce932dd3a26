from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm.packing import pack, packed_documents, packing_plan, read_tokenizer, tokenize


def check_places(rows, length):
    """Sequences are filled from 0 without gaps; returns how many there are."""
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= length
    return len(places)


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_every_piece_and_fill_sequences(seed):
    rng = random.Random(seed)
    counts = Counter(min(512, int(rng.paretovariate(0.7) * 9)) for _ in range(5000))
    plan = packing_plan(counts, 512)
    assert sum((Counter({x: k * times for x, k in Counter(parts).items()}) for parts, times in plan), Counter()) == counts
    assert all(sum(parts) <= 512 for parts, _ in plan)
    least = -(-sum(x * n for x, n in counts.items()) // 512)
    assert sum(times for _, times in plan) <= 1.01 * least + 1


def test_pieces_hold_the_tokenizer_s_ids(make_docs):
    spec = read_tokenizer()
    plain = Tokenizer.from_str(spec)
    texts = [None, "", "Été don't  STOP\n2024...", "<|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y", "á ́b \xa0 c\x85d \x1c e",
             "漢字 ＡＢＣ İI ΑΣ Σ", "word " * 30, "a \ue000 b\ue000 c", "\ue000"]
    found = defaultdict(list)
    for r in tokenize(make_docs([*enumerate(texts), (None, "x")]), spec, length=7, keep_ids=True).orderBy("doc_id", "piece").collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) <= 7
        assert r.start == len(found[r.doc_id])
        found[r.doc_id] += r.ids
    expected = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert dict(found) == {**expected, None: [*plain.encode("x", add_special_tokens=False).ids, 1]}


def test_equal_pieces_and_extra_columns(spark):
    rows = [(i % 3, 0, 5, "x") for i in range(200)] + [(9, 0, 11, None)] * 50 + [(None, 0, 1, "y")] * 30
    df = spark.createDataFrame(rows, "doc_id long, piece int, length long, offset string")
    packed = pack(df, 16).collect()
    assert len(packed) == len(rows) and check_places(packed, 16) <= -(-(1000 + 550 + 30) // 16) + 1
    assert pack(df.limit(0), 16).count() == 0


def test_documents_fit_into_few_sequences(spark, sf0001):
    rows = packed_documents(spark, sf0001).collect()
    assert len({r.doc_id for r in rows}) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert check_places(rows, 4096) <= -(-sum(r.length for r in rows) // 4096) + 2


def test_words_are_tokenized_by_tasks_only(make_docs, monkeypatch):
    monkeypatch.setattr("vitrine.llm.packing.WordTokenizer.__init__", None)  # holds for the driver only
    assert sorted((r.doc_id, r.length > 1) for r in tokenize(make_docs([(1, "some words"), (2, None)]), read_tokenizer()).collect()) == [(1, True), (2, False)]
    assert tokenize(make_docs([]), read_tokenizer()).count() == 0
