"""Accent folding as a column expression.

Spark has no Unicode normalisation function, so the canonical decomposition
(NFD) is applied through ``translate``: the table maps every precomposed
character whose decomposition starts with an ASCII letter to that letter.  It
is generated from ``unicodedata`` at import, not written by hand.  Whatever is
still non-ASCII afterwards (combining marks, letters without an ASCII base such
as 'ø' or 'ß', emoji) is removed, which is what "decompose, then drop
non-ASCII" does.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_ASCII = r"[^\x00-\x7F]"


@lru_cache(maxsize=1)
def nfd_base_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: precomposed -> ASCII base."""
    src, dst = [], []
    for cp in range(0x80, 0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed != ch and decomposed[0] < "\x80":
            src.append(ch)
            dst.append(decomposed[0])
    return "".join(src), "".join(dst)


def fold_text(col: str | Column) -> Column:
    """Lower-case, strip accents (NFD) and drop every non-ASCII character.

    Blanks and punctuation are kept; folding is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    src, dst = nfd_base_table()
    return F.regexp_replace(F.translate(F.lower(c), src, dst), NON_ASCII, "")


def fold_text_py(value: str | None) -> str | None:
    """The same folding in plain Python, for checking the column expression."""
    if value is None:
        return None
    return unicodedata.normalize("NFD", value.lower()).encode("ascii", "ignore").decode("ascii")
