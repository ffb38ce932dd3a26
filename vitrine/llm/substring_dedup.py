"""Removal of long passages that occur earlier in the corpus.

Repeats are searched by recompression.  Each round gives one name to every run of equal
symbols, and then to every pair of a left symbol and a right one; a hash puts symbols on
either side, anew in each round.  Names are hashes of what they stand for, so they agree
in all documents without a dictionary.  Equal passages get equal symbols everywhere but
near their edges, where a symbol may depend on words outside.  Each window of words is
known by one high-level symbol that depends on no word outside it; a window whose symbol
occurs once in the corpus can't repeat.  The few others are verified by 96-bit hashes of
all their words, and the earliest start of each decides which words go.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import encode, exact_id, few, read_table, split_words, stored
from vitrine.llm.shingles import EMPTY, PLACES, mix, windows, word_hashes

#: Odd factor of the hashes of word ranges, and its inverse modulo 2**64.
BASE = int(PLACES[60])
INVERSE = pow(BASE, -1, 2**64)
#: Repeated names or copies, of 8 or 16 bytes, that every task may hold.
BROADCAST_ROWS = 2_000_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def range_hashes(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of the words from each ``low`` up to ``high``, wherever they stand."""
    powers = np.full((2, len(hashes) + 1), [[BASE], [INVERSE]], np.uint64)
    powers[:, 0] = 1
    powers = np.cumprod(powers, axis=1, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[0, :-1], out=sums[1:])
    return mix((sums[high] - sums[low]) * powers[1, low])


def recompress(hashes: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a text after some rounds, each with the range of words that it depends on.

    Wherever those words occur, the same symbol arises from them.  Symbols that depend
    on where the text begins or ends have a range from -1 or up to the number of words
    plus one.  Neither end of the ranges ever decreases along the text.
    """
    n = len(hashes)
    names, low, high = hashes, np.arange(n), np.arange(1, n + 1)
    for turn in range(rounds):
        # A run ends where its neighbours differ, so it depends on both of them.
        heads = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        lengths = np.diff(heads, append=len(names))
        low = np.append(-1, low)[heads]
        high = np.append(high, n + 1)[heads + lengths]
        names = names[heads]
        runs = np.flatnonzero(lengths > 1)
        names[runs] = mix(names[runs] * PLACES[61] + lengths[runs].astype(np.uint64))
        # A left symbol looks at the next one, a right symbol at the one before.
        left = (mix(names + PLACES[turn]) >> np.uint64(63)).astype(bool)
        pairs = np.flatnonzero(left[:-1] & ~left[1:])
        before, after = np.append(-1, low[:-1]), np.append(high[1:], n + 1)
        low, high = np.where(left, low, before), np.where(left, after, high)
        names[pairs] = mix(names[pairs] * PLACES[62] + names[pairs + 1] * PLACES[63])
        single = np.ones(len(names), bool)
        single[pairs + 1] = False
        names, low, high = names[single], low[single], high[single]
    return names, low, high


def window_names(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window of words, a name that is the same wherever the window occurs.

    It is the least among the symbols that depend on no word outside the window, each
    taken with all words that it depends on.  After k rounds without runs, a window of
    6 * 2**k - 5 words always holds such a symbol.  A window without one lies in a long
    run and is named by all its words.
    """
    n = len(hashes)
    if n < window:
        return EMPTY
    names, low, high = recompress(hashes, ((window + 5) // 6).bit_length() - 1)
    at = np.arange(n - window + 1)
    first = np.searchsorted(low, at)
    last = np.searchsorted(high, at + window, side="right") - 1
    inside = (low >= 0) & (high <= n)
    names = np.where(inside, names, 0)
    names[inside] = mix(names[inside] ^ range_hashes(hashes, low[inside], high[inside]))
    best = names[np.minimum(first, len(names) - 1)]
    for step in range(1, int((last - first).max()) + 1):
        np.minimum(best, names[np.clip(first + step, 0, np.maximum(last, 0))], out=best)
    without = np.flatnonzero(last < first)
    if len(without):
        best[without] = windows(hashes, window)[without]
    return best


def names_of_texts(texts: list[np.ndarray], window: int, together: int = 65_536) -> Iterator[np.ndarray]:
    """``window_names`` of every text.

    Short texts are joined with a word between them, up to ``together`` words in all:
    no window of a text holds that word, so no name depends on the neighbours.
    """
    between = np.zeros(1, np.uint64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    done = 0
    while done < len(texts):
        before = ends[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(ends, before + together, side="right")))
        names = window_names(np.concatenate([part for t in texts[done:stop] for part in (t, between)]), window)
        for text, end in zip(texts[done:stop], ends[done:stop] - before, strict=True):
            yield names[end - 1 - len(text):max(end - window, end - 1 - len(text))]
        done = stop


def _survey(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for docs in batches:
        texts, sizes, digests, names = [], [], [], []
        for text in docs["text"]:
            words = split_words(text)
            sizes.append(len(words))
            digests.append(hashlib.sha256(b" ".join(words)).digest())
            texts.append(word_hashes(words) if len(words) >= window else EMPTY)
        for hashes, found in zip(texts, names_of_texts(texts, window), strict=True):
            again = found[_later(windows(hashes, window))]
            names.append(np.concatenate([np.unique(found), np.unique(again)]).view(np.int64))  # twice if the text repeats itself
        yield docs[["id", "check"]].assign(n_words=sizes, digest=digests, names=names)


def _later(hashes: np.ndarray) -> np.ndarray:
    """Places whose value occurs earlier as well."""
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    return np.flatnonzero(~first)


def _candidates(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Windows whose names repeat: first starts in the document with hashes, and all later starts."""
    for docs in batches:
        starts, hashes, more, later = [], [], [], []
        texts = [word_hashes(split_words(t)) for t in docs["text"]]
        for words, names, shared in zip(texts, names_of_texts(texts, window), docs["names"], strict=True):
            found = windows(words, window)
            later.append(_later(found).astype(np.int32))
            named = np.isin(names, np.asarray(shared, np.int64).view(np.uint64))
            named[later[-1]] = False
            starts.append(np.flatnonzero(named).astype(np.int32))
            hashes.append(found[named].view(np.int64))
            more.append((windows(mix(words), window)[named] >> np.uint64(32)).astype(np.uint32).view(np.int32))
        yield docs[["id", "check", "text"]].assign(starts=starts, hashes=hashes, more=more, later=later)


def cut_words(text: str, starts: np.ndarray, window: int) -> tuple[str, list[bytes], int]:
    """The text without the words of the windows at ``starts``, its words, and how many went."""
    data = encode(text)
    spans = [m.span() for m in WORD.finditer(data)]
    edges = np.zeros(len(spans) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    gone = np.cumsum(edges[:-1]) > 0
    kept = [i for i in range(len(spans)) if not gone[i]]
    parts = [data[spans[i][0]:spans[i + 1][0] if i + 1 < len(spans) else len(data)] for i in kept]
    return b"".join(parts).decode("utf-8", "surrogatepass"), [data[slice(*spans[i])] for i in kept], int(gone.sum())


def _cut(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for docs in batches:
        out = []
        for key, check, text, starts, later in zip(*[docs[c] for c in ("id", "check", "text", "starts", "later")], strict=True):
            cuts = np.union1d(later, () if starts is None else starts).astype(np.int64)
            if len(cuts):
                rest, words, gone = cut_words(text, cuts, window)
                out.append((key, check, rest, gone, hashlib.sha256(b" ".join(words)).digest()))
        yield pd.DataFrame(out, columns=["id", "check", "rest", "n_removed", "digest"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> tuple[DataFrame, DataFrame]:
    """What is left of every document, as two tables.

    The first has a row per document: id, check (a checksum of its text), n_words,
    n_removed and digest (SHA-256 of the kept words, joined by one space).  The second
    has id, check and ``rest``, the remaining text, of the documents that lose words.

    A word goes if a window of ``window`` words that covers it starts
    earlier as well, in a document with a smaller id or before it in the same one.
    Documents without an id are left whole and aren't compared; equal rows are treated
    alike, and rows that share an id but not their text aren't compared with each other.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).withColumn(
        "check", F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(-1)))
    survey = stored(rows.withColumn("id", exact_id("id")).mapInPandas(
        lambda b: _survey(b, window), "id string, check long, n_words long, digest binary, names array<long>")
        .withColumn("id", F.col("id").cast("long")), "survey")
    compared = survey.where((F.col("n_words") >= window) & F.col("id").isNotNull())
    # Whole copies lose every word, so only the first of them is searched.
    firsts = compared.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = stored(compared.join(firsts, "digest").where("id > first").select("id", "check").distinct(), "copies")
    names = compared.join(few(copies, BROADCAST_ROWS), ["id", "check"], "left_anti").select("id", "check", F.explode("names").alias("name"))
    repeated = stored(names.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"), "repeated-names")
    shared = stored(names.join(few(repeated, BROADCAST_ROWS), "name").groupBy("id", "check").agg(F.collect_set("name").alias("names")), "shared-names")
    searched = rows.join(few(shared.select("id", "check"), BROADCAST_ROWS), ["id", "check"], "left_semi")  # before texts are shuffled
    found = stored(searched.join(shared, ["id", "check"]).mapInPandas(
        lambda b: _candidates(b, window),
        "id long, check long, text string, starts array<int>, hashes array<long>, more array<int>, later array<int>"), "windows")
    each = found.select("id", "check", F.explode(F.arrays_zip("starts", "hashes", "more")).alias("w")).select(
        "id", "check", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"), F.col("w.more").alias("more"))
    earliest = each.groupBy("hash", "more").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    starts = each.join(earliest, ["hash", "more"]).where("id > first").groupBy("id", "check").agg(F.collect_set("start").alias("starts"))
    cut = stored(found.drop("starts", "hashes", "more").join(starts, ["id", "check"], "left").mapInPandas(
        lambda b: _cut(b, window), "id long, check long, rest string, n_removed long, digest binary"), "rests")
    cut = cut.dropDuplicates(["id", "check"])
    nothing = F.lit(hashlib.sha256(b"").digest())
    emptied = copies.select("id", "check", F.lit("").alias("rest"), F.lit(None).cast("long").alias("n_removed"), nothing.alias("digest"))
    changed = cut.unionByName(emptied)
    left = (survey.drop("names").withColumnRenamed("digest", "whole")
            .join(changed.drop("rest").withColumn("hit", F.lit(True)), ["id", "check"], "left")
            .select("id", "check", "n_words",
                    F.when(F.col("hit"), F.coalesce("n_removed", "n_words")).otherwise(0).alias("n_removed"),
                    F.coalesce("digest", "whole").alias("digest")))
    return left, changed.select("id", "check", "rest")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that every document keeps when passages of 20 words found earlier are removed."""
    left, _ = remove_repeats(read_table(spark, source_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.lower(F.hex("digest")).alias("kept_sha256"))
