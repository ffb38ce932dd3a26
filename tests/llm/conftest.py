"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang, source), with columns that clash with results."""
    def make(rows, extra=True):
        full = [(r[0], r[1], *(r[2:4] if len(r) > 2 else ("en", "web")), 0) for r in rows]
        df = spark.createDataFrame(full, DOCUMENTS)
        return df.selectExpr("*", "'x' AS kept", "'y' AS n_words", "'z' AS score") if extra else df
    return make
