from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitrine.llm.phrases import Proposals, collocations, count_phrases, document_collocations, frequent_phrases, stretches


def by_brute_force(rows, least=30, longest=4, best=2000):
    """Collocations of (lang, text) rows from counts of all phrases."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                found[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i:i + k]] = max(covered[p[i:i + k]], a)
        scored = []
        for p, a in phrases.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * covered[p] < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_odd_texts_match_brute_force(spark):
    rng = random.Random(12)
    # Words made up for this test: frequent, rare, with accents, with characters that end no word.
    words = ["New", "york", "new", "É", "é", "a\x1cb", "-", " ", "of", "the", *(f"w{i}" for i in range(30))]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "!?", "\x0b"]
    text = lambda n: "".join(rng.choice(words[:rng.choice([4, 12, 40])]) + rng.choice(ends) for _ in range(n))
    rows = [(rng.choice(["en", "en", "de", None]), text(rng.randrange(60))) for _ in range(400)]
    rows += [("en", text(20_000)), ("en", None), ("de", ""), ("fr", "..."), ("en", "to be or not to be " * 40)] + [("de", "same old story")] * 50
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(3)
    expected = by_brute_force(rows, least=10, best=50)
    assert {r[0] for r in expected} == {"en", "de", "und"} and len(expected) > 80
    # Without a sample, all longer phrases are found by the second pass.
    for share, likely in ((0.3, 2), (0.0, 1)):
        phrases = frequent_phrases(df, least=10, share=share, likely=likely)
        assert sorted(map(tuple, collocations(phrases, best=50).collect())) == expected
    assert collocations(frequent_phrases(df.limit(0))).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_documents_match_brute_force(spark, request, which):
    source = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{source}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, document_collocations(spark, source).collect())) == by_brute_force(rows)


def test_only_proposed_phrases_and_their_border_are_counted(spark):
    none = Proposals(np.zeros(1 << 15, np.uint8))
    some = none.with_phrases(spark.createDataFrame([("en", b"a"), ("en", b"b"), ("en", b"a b")], "lang string, phrase binary"))
    rows = [("en", b"a b a c b a b"), ("de", b"a b")]
    found = lambda *by: {(r["lang"], r["phrase"]): r["n"] for b in count_phrases(rows, 3, *by) for r in b.to_pylist() if r["words"] > 1}
    assert found(none) == {}
    assert found(some) == {("en", b"a b"): 2, ("en", b"b a"): 2}
    more = some.with_phrases(spark.createDataFrame([("en", b"b a")], "lang string, phrase binary"))
    assert found(more, some) == {("en", b"a b a"): 1, ("en", b"b a b"): 1}


def test_many_phrases_are_handed_on_in_small_batches():
    text = b" ".join(b"w%d" % i for i in range(70_000))
    batches = list(count_phrases([("en", text)], 2))
    assert max(b.num_rows for b in batches) <= 32_768
    assert sum(b.num_rows for b in batches) == 1 + 70_000 + 69_999


def test_long_texts_are_cut_only_where_pieces_end(spark):
    rng = random.Random(5)
    # Text made up for this test, with characters of one to four bytes and all ends of pieces.
    text = "".join(rng.choice("abcé漢😀 \t") * 3 + rng.choice(["", "", "", *".,;:!?\n\x0b\x0c\r"]) for _ in range(60_000))
    unbroken = "no end " * 5_000
    df = spark.createDataFrame([("a", text), ("b", unbroken), ("c", ""), ("d", "short")], "lang string, text string")
    found = defaultdict(list)
    for row in stretches(df).collect():
        found[row.lang].append(row.text)
    assert "".join(found["a"]) == text
    assert max(map(len, found["a"])) < 2_000
    assert all(part[-1] in ".,;:!?\n\x0b\x0c\r" for part in found["a"][:-1])
    assert (found["b"], found["c"], found["d"]) == ([unbroken], [""], ["short"])
    # Bytes made up for this test that are no UTF-8 stay as they are.
    broken = df.limit(1).selectExpr("lang", "CAST(unhex(repeat('FF2E41', 2000)) AS STRING) AS text")
    assert [bytes(r.text) for r in stretches(broken).selectExpr("CAST(text AS BINARY) AS text").collect()] == [b"\xff.A" * 2000]
