from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from vitrine.llm.shingles import windows, word_hashes
from vitrine.llm.substring_dedup import documents_without_repeats, names_of_texts, recompress, remove_repeats, window_names

NOTHING = hashlib.sha256(b"").hexdigest()


def by_definition(docs, window=20):
    """Kept words when every window that starts earlier as well is removed; ids without repeats."""
    seen, out = set(), {}
    for key, text in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            content = tuple(words[i:i + window])
            if content in seen:
                gone.update(range(i, i + window))
            seen.add(content)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[key] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def found(left):
    return {r.id: (r.n_words, r.n_removed, bytes(r.digest).hex()) for r in left.collect()}


@pytest.mark.parametrize(("kinds", "window"), [(2, 20), (9, 20), (900, 20), (9, 5), (900, 50)])
def test_equal_windows_have_equal_names_whatever_surrounds_them(kinds, window):
    rng = random.Random(2)
    words = [str(rng.randrange(kinds)).encode() for _ in range(4000)]
    words[1000:1060] = [b"1"] * 60
    hashes = word_hashes(words)
    names = window_names(hashes, window)
    assert len(names) == len(hashes) - window + 1
    for at in [*range(960, 1070), *rng.sample(range(3900), 300)]:
        around = word_hashes([str(rng.randrange(kinds)).encode() for _ in range(8)])
        moved = np.concatenate([around[:5], hashes[at:at + window], around[5:]])
        assert window_names(moved, window)[5] == names[at]
        assert window_names(hashes[at:at + window], window)[0] == names[at]
        assert windows(moved, window)[5] == windows(hashes, window)[at]


def test_texts_named_together_keep_their_names():
    rng = random.Random(5)
    texts = [word_hashes([str(rng.randrange(50)).encode() for _ in range(n)]) for n in (0, 19, 20, 300, 0, 0, 21, 5, 90, 0)]
    for together in (1, 100, 10_000):
        found = list(names_of_texts(texts, 20, together))
        assert [n.tolist() for n in found] == [window_names(t, 20).tolist() for t in texts]
    assert list(names_of_texts([], 20)) == []


def test_symbols_grow_with_the_rounds_and_depend_on_few_words():
    hashes = word_hashes([str(i * i % 99991).encode() for i in range(6000)])
    sizes = []
    for rounds in range(4):
        names, low, high = recompress(hashes, rounds)
        sizes.append(len(names))
        assert (np.diff(low) >= 0).all() and (np.diff(high) >= 0).all()
    assert all(b < 0.85 * a for a, b in zip(sizes, sizes[1:]))
    assert len(recompress(np.repeat(hashes[:1], 5000), 1)[0]) == 1  # one run
    names = window_names(hashes, 20)
    assert len(np.unique(names)) < len(names) / 3  # neighbours share their names


def test_repeats_match_the_definition(make_docs):
    rng = random.Random(4)
    prose = lambda n: rng.choices(["a", "b", "c", "été", "d!", "x\xa0y"], k=n)
    passage = prose(37)
    docs = [(i, " \n".join(prose(rng.randrange(70)))) for i in range(60)]
    docs += [(100 + i, " ".join(prose(9) + passage[i % 3:] + prose(30) + passage * (i % 2))) for i in range(25)]
    docs += [(200, "w " * 90), (201, "w " * 25), (202, "w " * 19), (203, ""), (204, None), (205, docs[70][1]), (206, docs[70][1]), (-5, docs[70][1])]
    left, changed = remove_repeats(make_docs(docs))
    expected = by_definition(docs)
    assert found(left) == expected
    rests = {r.id: r.rest for r in changed.collect()}
    assert set(rests) == {k for k, v in expected.items() if v[1]}
    assert all(hashlib.sha256(" ".join(re.findall(r"[^\x20\x09-\x0D]+", t)).encode()).hexdigest() == expected[k][2]
               for k, t in rests.items())


def test_odd_rows(make_docs):
    text = " ".join(map(str, range(30)))
    left, _ = remove_repeats(make_docs([(None, text), (1, text), (1, text), (1, "other"), (3, text)]))
    assert sorted((r.id or 0, r.n_words, r.n_removed) for r in left.collect()) == [
        (0, 30, 0), (1, 1, 0), (1, 30, 0), (1, 30, 0), (3, 30, 30)]
    assert remove_repeats(make_docs([]))[0].count() == 0


def test_documents_match_the_definition(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    result = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in documents_without_repeats(spark, sf0001).collect()}
    assert result == by_definition(docs)
