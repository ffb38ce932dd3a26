"""Large ids stay exact beside a missing one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.llm.language_model import score_documents
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.packing import pack, read_tokenizer, tokenize
from vitrine.llm.piece_encoding import decode_parts, encode_texts, read_model
from vitrine.llm.substring_dedup import remove_repeats

LARGE = 2**60 + 1

OPERATORS = {
    "passages": lambda docs: remove_repeats(docs)[0].select("id"),
    "scores": lambda docs: score_documents(docs, F.lit(False)).select("doc_id"),
    "packing": lambda docs: pack(tokenize(docs, read_tokenizer())).select("doc_id"),
    "near duplicates": lambda docs: near_duplicates(docs).select("id"),
    "pieces": lambda docs: decode_parts(encode_texts(docs, read_model()), read_model()).select("doc_id"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_ids_stay_exact(make_docs, name):
    docs = make_docs([(LARGE, "one text"), (None, "another text"), (LARGE + 1, "a third")]).coalesce(1)
    assert {r[0] for r in OPERATORS[name](docs).collect()} == {LARGE, LARGE + 1, None}
