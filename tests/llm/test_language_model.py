from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.language_model import (
    GRAMS, ORDER, PIECE, block_words, bucket, contexts, document_scores, gram_costs, known_words, log_chances, merged_words, packed,
    predicted, running_text, score_documents, summed_costs, text_grams, unpacked, word_buckets,
)


def code(gram):
    return int.from_bytes(gram, "big")


def grams_of(texts):
    """Numbers of each byte with the five before it, in running texts that start after ends."""
    counts = Counter()
    for text in texts:
        text = b"\n" * ORDER + b"".join(w + b" " for w in text.lower().encode().split()) + b"\n"
        counts.update(text[i - ORDER:i + 1] for i in range(ORDER, len(text)))
    return counts


def chance(counts, context, byte):
    """Probability of a byte by its definition: from the longest context down, without the bytes ruled out before."""
    escape, out = 1.0, set()
    for size in range(ORDER, -1, -1):
        seen = Counter()
        for gram, n in counts.items():
            if gram[ORDER - size:ORDER] == context[ORDER - size:] and gram[-1] not in out:
                seen[gram[-1]] += n
        total = sum(seen.values())
        if byte in seen:
            return escape * (2 * seen[byte] - 1) / (2 * total)
        if seen:
            escape *= len(seen) / (2 * total)
        out |= set(seen)
    return escape / (256 - len(out))


def test_next_bytes_have_probabilities_that_sum_to_one():
    counts = grams_of(["then thence there", "the the nth a", "a then there the"])
    levels = contexts(np.array([code(g) for g in counts]), np.array(list(counts.values())), range(1, ORDER + 2), [])
    for context in (b"\n\n\n\n\n", b"\n\n\nth", b" then", b"n the", b"xxthe", b"zzzzz", b"he nt"):
        found = 10 ** log_chances(np.array([code(context + bytes([b])) for b in range(256)]), levels)
        assert found.sum() == pytest.approx(1.0), context
        assert found == pytest.approx([chance(counts, context, b) for b in range(256)]), context


def test_scores_follow_running_text_through_all_shorter_contexts(make_docs):
    docs = [(1, "The cat sat on the mat"), (2, "the dog sat"), (3, ""), (4, "the cat sat on a dog"), (5, "dog a on sat cat the"), (6, "Zebra")]
    counts = grams_of(t for k, t in docs if k < 4)
    found = {r.doc_id: r.score for r in score_documents(make_docs(docs), F.col("doc_id") >= 4).collect()}
    for key, text in docs:
        expected = sum(n * math.log10(chance(counts, g[:-1], g[-1])) for g, n in grams_of([text]).items())
        assert found[key] == pytest.approx(expected), text
    assert found[4] > found[5] + 1  # the same words in another order


def test_words_with_one_beginning_are_dealt_over_many_groups():
    rng = random.Random(2)
    addresses = ["http://" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(20_000)]  # made up for the test
    counts = grams_of([" ".join(addresses)])
    sizes = np.bincount(bucket(np.array([code(g) for g in counts]), 32), minlength=32)
    assert len(counts) > 100_000 and max(sizes) < 0.1 * len(counts) and min(sizes) > 0


def test_packed_numbers_come_back():
    for numbers in ([], [0], [1, 255, 256, 2**40 + 7, 2**48 - 1]):
        assert unpacked(packed(np.array(numbers, np.int64))).tolist() == numbers


def test_costs_are_the_same_however_many_blocks_share_a_group(spark):
    texts = ["then thence there", "the the nth a", "a then there the", "other words"]
    counts = [grams_of([t]) for t in texts]
    whole = sum(counts, Counter())
    rows = []
    for block, grams in enumerate(counts):
        codes = np.array(sorted(map(code, grams)))
        n = np.array([grams[int(c).to_bytes(ORDER + 1, "big")] for c in codes])
        short = Counter()
        for c, k in zip(codes.tolist(), n.tolist(), strict=True):
            short[c & 0xFFFFFF] += k
        names = sorted(short)
        rows.append((block, -1, packed(np.array(names)), packed(np.array([short[x] for x in names]))))
        places = bucket(codes, 3)
        rows += [(block, int(b), packed(codes[places == b]), packed(n[places == b])) for b in np.unique(places)]
    table = spark.createDataFrame(rows, GRAMS)
    for fan in (1, 2, 1000):
        found = {}
        for r in gram_costs(table, len(texts), fan).collect():
            found.update({(r.block, c): x for c, x in zip(unpacked(r.grams).tolist(), np.frombuffer(r.costs, np.float32).tolist(), strict=True)})
        assert found == {(b, code(g)): pytest.approx(math.log10(chance(whole, g[:-1], g[-1]))) for b, grams in enumerate(counts) for g in grams}


@pytest.mark.parametrize("parts", [1, 3])
def test_words_get_their_counts_of_all_blocks(spark, parts):
    rng = random.Random(5)
    blocks = {b: {w.encode(): rng.randrange(3) for w in rng.sample(["\n", "a", "b", "été", "x\xa0y", "the", "then", "cat"], 5)}
              for b in range(7)}
    total = sum((Counter(words) for words in blocks.values()), Counter())
    words = block_words(spark.createDataFrame([(b, list(w), list(w.values())) for b, w in blocks.items()],
                                              "block long, words array<binary>, counts array<long>"), 4)
    merged = merged_words(merged_words(words, parts), 1)
    assert merged.agg(F.sum("n"), F.sum("kinds")).first() == (total.total(), sum(n > 0 for n in total.values()))
    known = {r.block: np.concatenate([*map(unpacked, r.known)]) for r in known_words(words, merged, parts).collect()}
    for b, listed in blocks.items():
        order = np.argsort(word_buckets(list(listed), 4), kind="stable")
        assert known[b].tolist() == [total[list(listed)[i]] for i in order]


def test_counts_and_base_scores_match_their_definition(make_docs):
    docs = [(1, "The cat sat"), (2, "the the dog"), (3, "A cat \n\t barked"), (4, None), (5, ""), (6, "the cat"), (None, "dog")]
    held = {3, 6}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for k, t in docs}
    counts = Counter(w for k, ws in tokens.items() if k not in held for w in ws)
    n, kinds = sum(counts.values()), len(counts)
    rows = score_documents(make_docs(docs), F.col("doc_id").isin(*held)).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ws = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(ws), sum(w in counts for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in ws))
        assert r.score < 0
    assert score_documents(make_docs([]), F.lit(False)).count() == 0


def test_held_out_documents_are_likelier_than_the_same_letters_in_another_order(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    mirrored = docs.where("doc_id % 5 = 0").select((-1 - F.col("doc_id")).alias("doc_id"), F.reverse("text").alias("text"))
    found = {r.doc_id: r for r in score_documents(docs.union(mirrored), F.col("doc_id") % 5 <= 0).collect()}
    pairs = [(found[k].score, found[-1 - k].score) for k in found if k >= 0 and -1 - k in found and found[k].n_tokens > 20]
    assert pairs and all(a > b for a, b in pairs)


def test_every_document_is_scored(spark, sf0001):
    assert document_scores(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def test_long_texts_take_little_memory_beside_themselves():
    rng = np.random.default_rng(4)
    words = sorted([b"\n", *(b"word%d" % i for i in range(2000))])
    sizes = rng.integers(1, 3000, 700)
    codes = rng.integers(1, len(words), sizes.sum()).astype(np.int32)
    codes[np.cumsum(sizes) - 1] = 0
    tracemalloc.start()
    text, ends = running_text(words, codes, sizes)
    assert tracemalloc.get_traced_memory()[1] < 6 * len(text)
    grams = np.unique(np.concatenate([np.unique(piece) for _, piece in text_grams(text)]))
    costs = (grams % 1000).astype(np.float32)
    tracemalloc.reset_peak()
    before = tracemalloc.get_traced_memory()[0]
    found = summed_costs(text, ends, grams, costs)
    assert tracemalloc.get_traced_memory()[1] - before < 2 * len(text) + 64 * PIECE
    tracemalloc.stop()
    each = np.concatenate([piece for _, piece in text_grams(text)]) % 1000 * predicted(ends, len(text))[ORDER:]
    assert len(text) > 4 * PIECE and found == pytest.approx(np.add.reduceat(each, np.append(ORDER, ends[:-1]) - ORDER))
