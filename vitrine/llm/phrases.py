"""Collocations: phrases that occur oftener than their parts would suggest, by Toivonen's mining.

A sample of the documents proposes phrases.  One pass over all documents then counts,
exactly, all words and every longer phrase whose two shorter parts (without its last and
without its first word) were proposed: the proposed phrases and their negative border.
If a phrase turns out frequent that wasn't proposed, phrases that contain it may have
been left out.  It is then proposed as well, and another pass counts what that adds.
That pass also builds on every phrase that it counts, so nothing can be missing after it.

Proposals are kept as bits of a filter of fixed size, which every task gets.  Two phrases
that share a bit only make the border wider; the counts stay exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vitrine.llm.common import read_table, stored
from vitrine.llm.shingles import PLACES, mix

#: Characters that end a piece, within which phrases lie.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TO_POINTS = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))

#: A stretch of text: 1024 characters and the rest of the piece that they end in.
STRETCH = r"(?s).{1,1024}+[^.,;:!?\n\x0b\f\r]*+[.,;:!?\n\x0b\f\r]?+"

#: Phrases that are handed on at a time.
BATCH = 32_768

COUNTS = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.binary()), ("n", pa.int64())])
COUNT_COLUMNS = "lang string, words int, phrase binary, n long"


def phrase_codes(langs: pd.Series, phrases: pd.Series) -> np.ndarray:
    """Hash of each phrase (UTF-8, words joined by blanks) in its language."""
    seeds = {lang: xxh3_64_intdigest(lang.encode()) for lang in set(langs)}
    split = [phrase.split(b" ") for phrase in phrases]
    hashes = np.zeros((len(split), max(map(len, split), default=0)), np.uint64)
    for row, lang, words in zip(hashes, langs, split, strict=True):
        row[:len(words)] = [xxh3_64_intdigest(word, seeds[lang]) for word in words]
    return mix((hashes * PLACES[:hashes.shape[1]]).sum(1, dtype=np.uint64))


class Proposals:
    """A set of phrases as bits; it may hold a few more than were put in."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def holds(self, codes: np.ndarray) -> np.ndarray:
        place = codes % np.uint64(8 * len(self.bits))
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def with_phrases(self, phrases: DataFrame) -> Proposals:
        """These and the given phrases (lang, phrase), whose bits are found on the executors."""
        size = 8 * len(self.bits)

        def set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"place": (phrase_codes(batch["lang"], batch["phrase"]) % np.uint64(size)).astype(np.int64)})

        block = F.shiftright("place", 15)
        maps = (phrases.select("lang", "phrase").mapInPandas(set_bits, "place long").groupBy(block.alias("block"))
                .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits")).collect())  # no larger than the filter
        bits = self.bits.copy()
        for row in maps:
            bits[4096 * row.block:4096 * (row.block + 1)] |= np.frombuffer(row.bits, np.uint8)
        return Proposals(bits)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the distinct keys, in order: a place of each and how often it occurs; and for every key, which of them it is."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1]]))
    times = np.diff(starts, append=len(keys))
    which = np.empty(len(keys), np.int64)
    which[order] = np.repeat(np.arange(len(starts)), times)
    return order[starts], times, which


def count_phrases(rows: Iterable[tuple[str, bytes]], longest: int, proposed: Proposals | None = None,
                  counted: Proposals | None = None) -> Iterator[pa.RecordBatch]:
    """Occurrences of words and phrases in (language, text) rows, and of all words under 0 ``words``.

    Counts phrases of up to ``longest`` words whose shorter parts are all ``proposed``, or
    every phrase without proposals.  Where an earlier pass ``counted`` those of fewer
    proposals, only what these left out is counted, and every such phrase is built on.
    """
    texts, totals = defaultdict(list), {}
    for lang, text in rows:
        texts[lang].append(text)
    if not texts:
        return
    streams, words, langs, codes = [], [], [], []
    for lang, own in texts.items():
        split = b".".join([*own, b""]).lower().translate(TO_POINTS).replace(b".", b" . ").split()
        totals[lang] = len(split) - split.count(b".")
        coded = pa.array(split, pa.binary()).dictionary_encode()
        streams.append(coded.indices.to_numpy() + np.int64(len(words)))
        new, seed = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), xxh3_64_intdigest(lang.encode())
        words += new
        langs += [lang] * len(new)
        codes += [xxh3_64_intdigest(word, seed) for word in new]
    stream, codes = np.concatenate(streams), np.array(codes, np.uint64)
    times, ends = np.bincount(stream), np.array([word == b"." for word in words])
    lang_of, word_of, blank = pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.scalar(b" ", pa.binary())

    def batch(length: int, langs: pa.Array, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([langs, pa.array(np.full(len(n), length, np.int32)), phrases, pa.array(n.astype(np.int64))], COUNTS)

    def in_parts(places: np.ndarray) -> Iterator[np.ndarray]:
        return (places[at:at + BATCH] for at in range(0, len(places), BATCH))

    def is_open(codes: np.ndarray, by: Proposals | None) -> np.ndarray:
        return np.ones(len(codes), bool) if by is None else by.holds(codes)

    if counted is None:
        yield batch(0, pa.array(list(totals), pa.string()), pa.array([b""] * len(totals), pa.binary()), np.array(list(totals.values())))
        for part in in_parts(np.flatnonzero(~ends)):
            yield batch(1, lang_of.take(pa.array(part)), word_of.take(pa.array(part)), times[part])
    sums = codes * PLACES[0]
    shown, old = (is_open(mix(sums), p) for p in (proposed, counted))
    shown[ends] = False
    at, gram = np.arange(len(stream)), stream  # where phrases of the present length begin, and which they are
    for length in range(2, longest + 1):
        next_to = np.flatnonzero(at[1:] == at[:-1] + 1)
        pair = next_to[shown[gram[next_to]] & shown[gram[next_to + 1]]]
        left, right = gram[pair], gram[pair + 1]
        first, n, ids = distinct(left * len(shown) + right)
        if not len(first):
            return
        at = at[pair]
        begin = at[first]
        sums = sum(codes[stream[begin + k]] * PLACES[k] for k in range(length))
        new = np.arange(len(first)) if counted is None else np.flatnonzero(~(old[left[first]] & old[right[first]]))
        for part in in_parts(new):
            parts = [pa.array(stream[begin[part] + k]) for k in range(length)]
            yield batch(length, lang_of.take(parts[0]), pc.binary_join_element_wise(*map(word_of.take, parts), blank), n[part])
        shown, old = (is_open(mix(sums), p) for p in (proposed, counted))
        if counted is not None:
            shown[new], old[new] = True, False
        gram = ids


def stretches(texts: DataFrame) -> DataFrame:
    """The (lang, text) rows with long texts cut where pieces end, so that no phrase is cut.

    Rows reach Python by the thousands at a time; short ones keep that small, however long
    the documents are.  A text that isn't valid UTF-8 stays whole, as it is.
    """
    cut = F.when(F.is_valid_utf8("text"), F.regexp_extract_all("text", F.lit(STRETCH), F.lit(0))).otherwise(F.array("text"))
    return texts.select("lang", F.explode_outer(cut).alias("text")).select("lang", F.coalesce("text", F.lit("")).alias("text"))


def phrase_counts(texts: DataFrame, longest: int, proposed: Proposals | None = None, counted: Proposals | None = None,
                  least: int = 1, chunk: int = 1 << 21) -> DataFrame:
    """Phrases of the (lang, text) rows found ``least`` times, with their exact counts; see ``count_phrases``.

    Tasks count ``chunk`` bytes of text at a time, which bounds their memory; the counts of a
    task's chunks are added up before they are shuffled.
    """
    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns), strict=True):
                rows.append(row)
                size += len(row[1])
                if size >= chunk:
                    yield from count_phrases(rows, longest, proposed, counted)
                    rows, size = [], 0
        yield from count_phrases(rows, longest, proposed, counted)

    rows = stretches(texts).select("lang", F.col("text").cast("binary").alias("text"))
    return (rows.mapInArrow(count_texts, COUNT_COLUMNS).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("words") == 0)))


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, share: float = 0.1, likely: int = 2,
                     filter_bytes: int = 1 << 23) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language: (lang, words, phrase, n).

    Rows with 0 ``words`` hold the number of all word occurrences.  A NULL ``lang`` is
    'und', a NULL ``text`` is empty.  Phrases found ``likely`` times in a sample of about
    ``share`` of the documents are proposed; these and the size of the filter
    influence the work, not the result.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    proposed = Proposals(np.zeros(filter_bytes, np.uint8)).with_phrases(
        phrase_counts(texts.sample(share, seed=12), longest - 1, least=likely).where("words > 0"))
    found = stored(phrase_counts(texts, longest, proposed, least=least), "phrases")
    wider = proposed.with_phrases(found.where((F.col("words") > 0) & (F.col("words") < longest)))
    if not np.array_equal(wider.bits, proposed.bits):
        found = found.union(stored(phrase_counts(texts, longest, wider, proposed, least), "more-phrases"))
    return found.select("lang", "words", F.col("phrase").cast("string").alias("phrase"), "n")


def collocations(phrases: DataFrame, best: int = 2000, covered: int = 80) -> DataFrame:
    """Each language's ``best`` phrases by score: (lang, rank, phrase, a, l, r, n, score).

    A phrase found ``a`` times is cut where its parts, found ``l`` and ``r`` times, give
    the lowest score, 2,000,000 a / (l + r) rounded down.  Phrases that lie within a
    longer one found at least ``covered`` % as often are left out.  Ties go to the
    phrase found oftener, then to the first in byte order.
    """
    words = F.split("phrase", " ")
    parts = phrases.where("words > 0").select("lang", "phrase", "n")
    long = phrases.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns(
        {"head": F.concat_ws(" ", F.slice(words, 1, F.col("k"))), "tail": F.concat_ws(" ", F.slice(words, F.col("k") + 1, F.col("words")))})
    counts = (cuts.join(parts.toDF("lang", "head", "l"), ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
              .withColumn("score", F.expr("(CAST(2000000 AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(20, 0))) DIV (l + r)")))
    lowest = counts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    inner = long.where("words > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
        "first -> concat_ws(' ', slice(split(phrase, ' '), first, size)))))")).alias("phrase"))
    cover = inner.groupBy("lang", "phrase").agg(F.max("a").alias("cover"))
    kept = lowest.join(cover, ["lang", "phrase"], "left").where(
        F.col("cover").isNull() | (100 * F.col("cover").cast("decimal(20,0)") < covered * F.col("a").cast("decimal(20,0)")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    total = phrases.where("words = 0").select("lang", "n")
    first = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)  # so that no task ranks a whole language
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in all documents."""
    return collocations(frequent_phrases(read_table(spark, source_dir, "documents")))
