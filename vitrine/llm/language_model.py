"""Language-model scores of documents, by prediction by partial matching.

A document's running text is its words, each followed by a space, and an end.  Every
byte is predicted from the five bytes before it, across word ends.  If the byte has not
followed them in the training texts, the model escapes to the last four bytes, and so on
through every shorter context down to none, and from there to a uniform choice.  An
escape is as likely as the number of different bytes seen says, and bytes that a longer
context has ruled out are excluded from the shorter ones.

The probability of a byte depends on itself and the five before it only, so each distinct
sequence of six bytes (a gram) is scored once, and a document's score is the sum over its
places.  The corpus is stored in blocks of coded words, and only the distinct words and
grams of blocks are shuffled.  Both travel packed: one row holds all words, or grams, of a
block that belong to one bucket.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import encode, exact_id, fold, read_table, stored

#: A document's end is a word of its own, which no other word can be.
END = b"\n"
#: Bytes of the longest context; a gram is such a context and the byte after it.
ORDER = 5
#: Contexts up to this length have at most 2**24 grams, whatever the corpus, so all tasks share their counts.
SHARED = 2
BLOCK_BYTES = 16 << 20
#: Places of the running text, or grams, that are worked on at once.  Together with the block this bounds a task's memory.
PIECE = 1 << 20
#: Buckets of grams for each root of the number of blocks, since distinct grams grow about as the root of the corpus.
BUCKETS = 16
#: Blocks whose grams come together in one group.
FAN = 1000
GRAMS = "block long, bucket int, grams binary, counts binary"
WORDS = "block long, bucket int, words binary, counts binary"


def _coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of documents with their distinct words in order, and each text as places in that list."""
    columns = ["block", "ids", "held", "sizes", "codes", "words", "counts"]

    def block(rows: list[tuple], codes: list[np.ndarray], places: dict[bytes, int]) -> pd.DataFrame:
        ids, held, sizes = zip(*rows, strict=True)
        learnt = [found for found, out in zip(codes, held, strict=True) if not out]
        counts = np.bincount(np.concatenate(learnt or [np.zeros(0, np.int32)]), minlength=len(places))
        words = sorted(places)
        order = np.fromiter(map(places.__getitem__, words), np.int32, len(words))
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order), dtype=np.int32)
        return pd.DataFrame([(uuid.uuid4().int >> 65, list(ids), list(held), list(sizes), rank[np.concatenate(codes)].tobytes(),
                              words, counts[order])], columns=columns)

    rows, codes, places, size = [], [], defaultdict(count().__next__), 0
    for docs in batches:
        for key, held, text in zip(docs["id"], docs["held"], docs["text"], strict=True):
            words = encode(text).lower().split()  # only A-Z change in bytes
            words.append(END)
            found = np.fromiter(map(places.__getitem__, words), np.int32, len(words))
            rows.append((key, bool(held), len(words)))
            codes.append(found)
            size += len(text or "") + 1
            if size >= BLOCK_BYTES:
                yield block(rows, codes, places)
                rows, codes, places, size = [], [], defaultdict(count().__next__), 0
    if rows:
        yield block(rows, codes, places)


def _ending(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of grams."""
    return grams & ((1 << 8 * size) - 1)


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in ascending order with the sums of their counts."""
    order = np.argsort(grams)
    grams = grams[order]
    starts = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


class Contexts:
    """What followed the contexts of one length in the training texts.

    ``shorter`` has the contexts that are one byte shorter.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shorter: Contexts | None) -> None:
        self.grams, self.counts = grams, counts
        self.names, starts = np.unique(grams >> 8, return_index=True)
        self.total = np.add.reduceat(counts, starts) if len(starts) else counts[:0]
        self.kinds = np.diff(starts, append=len(grams))
        #: What the bytes seen after a context count for after the shorter one.
        self.ruled_out = np.zeros_like(self.total)
        if shorter and len(starts):
            self.ruled_out = np.add.reduceat(shorter.count(_ending(grams, shorter.size)), starts)
        self.size = shorter.size + 1 if shorter else 1

    def count(self, grams: np.ndarray) -> np.ndarray:
        return _found(self.grams, grams, self.counts)[0]

    def after(self, names: np.ndarray) -> list[np.ndarray]:
        """All bytes seen after contexts, the different ones, and what these count for after the shorter context."""
        return _found(self.names, names, self.total, self.kinds, self.ruled_out)


def _found(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Values of the wanted keys, 0 for those that are missing."""
    if not len(keys):
        return [np.zeros(len(wanted), np.int64) for _ in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return [np.where(keys[at] == wanted, x[at], 0) for x in values]


def contexts(grams: np.ndarray, counts: np.ndarray, sizes: range, shorter: list[Contexts]) -> list[Contexts]:
    """``shorter`` and the contexts whose grams have ``sizes`` bytes, from counts of longer or equal grams."""
    levels, seen = list(shorter), counts > 0
    for size in sizes:
        levels.append(Contexts(*_summed(_ending(grams[seen], size), counts[seen]), levels[-1] if levels else None))
    return levels


def log_chances(grams: np.ndarray, levels: list[Contexts]) -> np.ndarray:
    """log10 probabilities of the last bytes of grams after those before them."""
    chance, escape, missing = np.zeros(len(grams)), np.ones(len(grams)), np.ones(len(grams), bool)
    out = out_kinds = np.zeros(len(grams), np.int64)
    for level in reversed(levels):
        gram = _ending(grams, level.size)
        n, (total, kinds, next_out) = level.count(gram), level.after(gram >> 8)
        twice, others = np.maximum(2 * (total - out), 1), kinds - out_kinds
        hit = missing & (n > 0)
        chance[hit] = (escape * (2 * n - 1) / twice)[hit]
        missing &= ~hit
        escape = np.where(others > 0, escape * others / twice, escape)
        out, out_kinds = next_out, kinds
    chance[missing] = (escape / np.maximum(256 - out_kinds, 1))[missing]
    return np.log10(chance)


def running_text(words: list[bytes], codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a block's documents, and where each document ends.

    An end is written ORDER times, which makes it the whole context of the next document's
    first byte.  Only its first byte is predicted.
    """
    spelled = [END * ORDER if w == END else w + b" " for w in words]
    text = END * ORDER + b"".join(b"".join(map(spelled.__getitem__, codes[at:at + PIECE // 16].tolist())) for at in range(0, len(codes), PIECE // 16))
    lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))[codes]
    return np.frombuffer(text, np.uint8), ORDER + np.cumsum(np.add.reduceat(lengths, np.cumsum(sizes) - sizes))


def text_grams(text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Grams that end at each place from ORDER on, in pieces with their first place."""
    for at in range(ORDER, len(text), PIECE):
        end = min(at + PIECE, len(text))
        grams = np.zeros(end - at, np.int64)
        for back in range(ORDER, -1, -1):
            grams <<= 8
            grams |= text[at - back:end - back]
        yield at, grams


def predicted(ends: np.ndarray, size: int) -> np.ndarray:
    """Whether the byte at each place is predicted."""
    places = np.ones(size, bool)
    places[:ORDER] = False
    for back in range(1, ORDER):
        places[ends - back] = False
    return places


def summed_costs(text: np.ndarray, ends: np.ndarray, grams: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Sum of the costs of each document's grams, which are all among the ascending ``grams``."""
    places, sums = predicted(ends, len(text)), np.zeros(len(ends))
    for at, piece in text_grams(text):
        wanted = places[at:at + len(piece)]
        cost = np.zeros(len(piece))
        cost[wanted] = costs[np.searchsorted(grams, piece[wanted])]
        first, stop = np.searchsorted(ends, [at, at + len(piece) - 1], side="right")  # documents of the first and last place
        sums[first:stop + 1] += np.add.reduceat(cost, np.append(at, ends[first:stop]) - at)
    return sums


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**48: the first bytes of all, then the second ones, and so on.

    The first bytes of ascending grams and of counts hardly differ, so they compress well.
    """
    return numbers.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 2:].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    places = np.frombuffer(data, np.uint8).reshape(6, -1)
    numbers = np.zeros((places.shape[1], 8), np.uint8)
    numbers[:, 2:] = places.T
    return numbers.view(">i8").ravel().astype(np.int64)


def bucket(grams: np.ndarray, n_buckets: int) -> np.ndarray:
    """Buckets of grams, by the bytes before the last that all longer contexts share."""
    before = (grams >> 8) & ((1 << 8 * (SHARED + 1)) - 1)
    return ((before * 0x9E3779B1 & 0xFFFFFFFF) * n_buckets) >> 32


def _block_counts(block: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of a block with their numbers in its training texts."""
    text, ends = running_text(list(block.words), np.frombuffer(block.codes, np.int32), np.asarray(block.sizes, np.int64))
    places = predicted(ends, len(text))
    training = np.repeat(~np.asarray(block.held, bool), np.diff(ends, prepend=ORDER))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at, piece in text_grams(text):
        wanted, learnt = places[at:at + len(piece)], training[at - ORDER:at - ORDER + len(piece)]
        for part, weight in ((piece[wanted & learnt], 1), (piece[wanted & ~learnt], 0)):
            part.sort()
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            found.append((part[starts], weight * np.diff(starts, append=len(part))))
        if sum(len(grams) for grams, _ in found[1:]) > max(PIECE, len(found[0][0])):
            found = [_summed(*map(np.concatenate, zip(*found, strict=True)))]
    return _summed(*map(np.concatenate, zip(*found, strict=True)))


def block_grams(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """(block, bucket, grams, counts) of all blocks, packed.  Bucket -1 has the grams of the shared contexts."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                grams, counts = _block_counts(row)
                short = _summed(_ending(grams[counts > 0], SHARED + 1), counts[counts > 0])
                buckets = bucket(grams, n_buckets)
                order = np.argsort(buckets, kind="stable")
                cuts = np.flatnonzero(np.diff(buckets[order])) + 1
                parts = [(-1, *short), *((buckets[at[0]], grams[at], counts[at]) for at in np.split(order, cuts))]
                yield pd.DataFrame([(row.block, b, packed(g), packed(n)) for b, g, n in parts],
                                   columns=["block", "bucket", "grams", "counts"])

    return blocks.select("block", "held", "sizes", "codes", "words").mapInPandas(pack, GRAMS)


def _merged(batches: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of packed rows with the sums of their counts, merged as they come."""
    found, size, most = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0, PIECE
    for rows in batches:
        for grams, counts in zip(rows["grams"], rows["counts"], strict=True):
            found.append((unpacked(grams), unpacked(counts)))
            size += len(found[-1][0])
            if size > most:
                found = [_summed(*map(np.concatenate, zip(*found, strict=True)))]
                size = len(found[0][0])
                most = 2 * size + PIECE
    return _summed(*map(np.concatenate, zip(*found, strict=True)))


def merged_grams(grams: DataFrame, parts: int) -> DataFrame:
    """Rows of ``block_grams`` with those of one bucket merged into ``parts`` rows, whose numbers take the blocks' place."""
    def merge(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, counts = _merged(batches)
        yield pd.DataFrame({"block": [key[1]], "bucket": [key[0]], "grams": [packed(found)], "counts": [packed(counts)]})

    return grams.groupBy("bucket", F.pmod("block", F.lit(parts)).alias("part")).applyInPandas(merge, GRAMS)


def gram_costs(grams: DataFrame, n_blocks: int, fan: int = FAN) -> DataFrame:
    """(block, grams, costs): log10 probabilities of the last bytes of each block's grams, from rows of ``block_grams``.

    A bucket has the complete counts of its contexts of three bytes or more, of at most
    2**24 grams for each such three bytes.  Counts of many blocks are merged in two steps,
    and costs are looked up for ``fan`` blocks at a time, so no group grows with the corpus.
    """
    parts = n_blocks // fan + 1
    counts = merged_grams(grams, parts) if parts > 1 else grams
    short = merged_grams(counts.where("bucket = -1"), 1).first()
    levels = contexts(unpacked(short.grams), unpacked(short.counts), range(1, SHARED + 2), []) if short else []
    shared = grams.sparkSession.sparkContext.broadcast(levels)

    def score(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = _merged(batches)
        costs = log_chances(found, contexts(found, n, range(SHARED + 2, ORDER + 2), shared.value))
        yield pd.DataFrame({"bucket": [key[0]], "grams": [packed(found)], "costs": [costs.astype(np.float32).tobytes()]})

    def look_up(rows: pd.DataFrame, scored: pd.DataFrame) -> pd.DataFrame:
        known, costs = unpacked(scored["grams"].iloc[0]), np.frombuffer(scored["costs"].iloc[0], np.float32)
        return pd.DataFrame({"block": rows["block"], "grams": rows["grams"],
                             "costs": [costs[np.searchsorted(known, unpacked(g))].tobytes() for g in rows["grams"]]})

    scored = (counts.where("bucket >= 0").groupBy("bucket").applyInPandas(score, "bucket int, grams binary, costs binary")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    wanted = grams.where("bucket >= 0").select("block", "bucket", "grams", F.pmod("block", F.lit(parts)).cast("int").alias("part"))
    return (wanted.groupBy("bucket", "part").cogroup(scored.groupBy("bucket", "part"))
            .applyInPandas(look_up, "block long, grams binary, costs binary"))


def word_buckets(words: list[bytes], n_buckets: int) -> np.ndarray:
    return (np.fromiter(map(zlib.crc32, words), np.int64, len(words)) * n_buckets) >> 32


def block_words(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """(block, bucket, words, counts) of all blocks, packed, with the words' order kept in each bucket."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                words, counts = list(row.words), np.asarray(row.counts, np.int64)
                buckets = word_buckets(words, n_buckets)
                order = np.argsort(buckets, kind="stable")
                parts = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
                yield pd.DataFrame([(row.block, buckets[at[0]], b" ".join(map(words.__getitem__, at.tolist())), packed(counts[at]))
                                    for at in parts], columns=["block", "bucket", "words", "counts"])

    return blocks.select("block", "words", "counts").mapInPandas(pack, WORDS)


def merged_words(words: DataFrame, parts: int) -> DataFrame:
    """Rows of ``block_words`` with those of one bucket merged into ``parts`` rows, whose numbers take the blocks' place.

    ``n`` is the sum of their counts and ``kinds`` the number of words that have any.
    """
    def merge(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for rows in batches:
            for listed, counts in zip(rows["words"], rows["counts"], strict=True):
                for word, n in zip(listed.split(b" "), unpacked(counts).tolist(), strict=True):
                    found[word] += n
        counts = np.fromiter(found.values(), np.int64, len(found))
        yield pd.DataFrame({"block": [key[1]], "bucket": [key[0]], "words": [b" ".join(found)], "counts": [packed(counts)],
                            "n": [counts.sum()], "kinds": [(counts > 0).sum()]})

    return (words.select("block", "bucket", "words", "counts").groupBy("bucket", F.pmod("block", F.lit(parts)).alias("part"))
            .applyInPandas(merge, f"{WORDS}, n long, kinds long"))


def known_words(words: DataFrame, merged: DataFrame, parts: int) -> DataFrame:
    """(block, known): for each bucket in turn, the counts that a block's words have in all blocks."""
    def look_up(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(found["words"].iloc[0].split(b" "), unpacked(found["counts"].iloc[0]).tolist(), strict=True))
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "known": [
            packed(np.fromiter(map(counts.__getitem__, listed.split(b" ")), np.int64)) for listed in rows["words"]]})

    wanted = words.select("block", "bucket", "words", F.pmod("block", F.lit(parts)).cast("int").alias("part"))
    merged = merged.select("bucket", "words", "counts", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    found = wanted.groupBy("bucket", "part").cogroup(merged.groupBy("bucket", "part")).applyInPandas(
        look_up, "block long, bucket int, known binary")
    return found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "known")))["known"].alias("known"))


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all documents by a model of those that ``held_out`` is false for.

    Returns the key, held_out, n_tokens (words and one end), n_known (tokens found in
    the training texts), train_tokens (of all training texts), base_score (smoothed
    word frequencies) and score (partial matching), both log10 probabilities.  A missing
    text has an end only.  Repeated rows count and are scored one by one.
    """
    rows = docs.select(exact_id(key).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text).alias("text"))
    blocks = stored(rows.mapInPandas(_coded, "block long, ids array<string>, held array<boolean>, sizes array<int>, codes binary, "
                                             "words array<binary>, counts array<long>"), "coded")
    n_blocks = blocks.count()
    n_buckets, parts = BUCKETS * (math.isqrt(n_blocks) + 1), n_blocks // FAN + 1
    words = block_words(blocks, n_buckets)
    counted = merged_words(words, parts)
    merged = stored(merged_words(counted, 1) if parts > 1 else counted, "words")
    n_all, kinds = merged.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    costs = gram_costs(stored(block_grams(blocks, n_buckets), "grams"), n_blocks)

    def summed(coded: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = coded.iloc[0]
        sizes, codes = np.asarray(row["sizes"], np.int64), np.frombuffer(row["codes"], np.int32)
        starts = np.cumsum(sizes) - sizes
        counts = np.zeros(len(row["words"]), np.int64)
        counts[np.argsort(word_buckets(list(row["words"]), n_buckets), kind="stable")] = np.concatenate([*map(unpacked, row["known"])])
        base = np.log10((counts + 0.5) / (n_all + 0.5 * (kinds + 1)))
        known, base = (np.add.reduceat(x[codes], starts) for x in ((counts > 0).astype(np.int64), base))
        text, ends = running_text(list(row["words"]), codes, sizes)
        keys = np.concatenate([unpacked(g) for g in found["grams"]])
        order = np.argsort(keys)
        keys, values = keys[order], np.concatenate([np.frombuffer(c, np.float32) for c in found["costs"]])[order]
        scores = summed_costs(text, ends, keys, values)
        return pd.DataFrame({"id": list(row["ids"]),
                             "held_out": list(row["held"]), "n_tokens": sizes, "n_known": known,
                             "train_tokens": n_all, "base_score": base,
                             "score": scores})

    return (blocks.drop("counts").join(known_words(words, merged, parts), "block").groupBy("block").cogroup(costs.groupBy("block"))
            .applyInPandas(summed, "id string, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                   "base_score double, score double")
            .withColumn("id", F.col("id").cast("long")).withColumnRenamed("id", key))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code length of every document under a model of four fifths of the documents."""
    docs = read_table(spark, source_dir, "documents")
    return score_documents(docs, fold("doc_id", 5) == 1)
