"""Packing of tokenized documents into training sequences of fixed length.

How to pack depends only on how many pieces there are of each length, and there are no
more lengths than tokens in a sequence.  So Spark counts the lengths, a plan is made
from the counts alone, and every piece finds its place from its rank within its length.

The plan takes the longest pieces first and looks for one, two or three lengths that
fill the gap exactly, among those still available.  Each combination is used as often
as its counts allow, which uses up a length, so a plan stays short however many
documents there are.  Where nothing fits exactly, the largest piece that fits goes in.
"""

from __future__ import annotations

import os
import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.common import common_words, encode, exact_id, read_table, stored

#: Words whose ids a task remembers; it starts anew beyond.
REMEMBERED = 500_000
#: A full stop or comma after a word: a token of its own, so the word is known without it.
WORD_END = re.compile(rb"(?<=[a-z0-9])([.,])(?=\s)")
#: A character for private use, which texts hardly have.
BETWEEN = "\ue000"


class WordTokenizer:
    """Token ids of texts, for tokenizers that never join what white space separates.

    Most words of a corpus recur, so each distinct word is tokenized once and remembered.
    """

    def __init__(self, spec: str, common: dict[bytes, bytes] | None = None) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.known: dict[bytes, bytes] = dict(common or {})

    @staticmethod
    def words(text: str | None) -> list[bytes]:
        data = encode(text)
        # A-Z are lowered anyway; special tokens, which start so, are found in the text as it is.
        return WORD_END.sub(rb" \1", data if b"<|" in data else data.lower()).split()

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word, found in one text with a rare character between the words."""
        def ids(texts: list[str]) -> list[bytes]:
            return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        found = ids([f" {BETWEEN} ".join(words)])[0].split(ids([BETWEEN])[0])
        return found if len(found) == len(words) else ids(words)  # a word may hold that character

    def learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Remembers the ids of new words; returns all that are known."""
        if words:
            self.known.update(zip(words, self._encode([w.decode("utf-8", "replace") for w in words]), strict=True))
        return self.known

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids as little-endian unsigned 32-bit integers."""
        for text in texts:
            words = self.words(text)
            if missing := list({w for w in words if w not in self.known}):
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                    missing = list(set(words))
                self.learn(missing)
            yield b"".join(map(self.known.__getitem__, words))


def common_ids(docs: DataFrame, spec: str, text: str = "text") -> bytes:
    """Pickled ids of the words that many documents share, for ``WordTokenizer``.

    A task tokenizes them: on the driver, the tokenizer would leave its memory taken for
    the rest of the session.
    """
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = [word for rows in batches for word in rows["word"]]
        yield pd.DataFrame({"known": [pickle.dumps(WordTokenizer(spec).learn(words))]})

    found = common_words(docs, text, WordTokenizer.words).mapInPandas(learn, "known binary").first()
    return bytes(found.known) if found else pickle.dumps({})


def tokenize(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text", length: int = 4096,
             end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, each ended by ``end_id``.

    ``spec`` is the JSON text of a tokenizer.  Returns the key, piece (from 0), start,
    length and ids_crc32 (of the ids as little-endian 32-bit integers), and with
    ``keep_ids`` the ids.  A missing text is empty: one piece of one token.  Repeated
    rows are tokenized one by one.
    """
    end = np.array([end_id], "<u4").tobytes()
    common = docs.sparkSession.sparkContext.broadcast(common_ids(docs, spec, text))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(spec, pickle.loads(common.value))
        for rows in batches:
            out = []
            for name, ids in zip(rows["key"], tokenizer.ids(rows["text"].tolist()), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    out.append((name, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                *([np.frombuffer(part, "<u4").astype(np.int32)] if keep_ids else [])))
            yield pd.DataFrame(out, columns=["key", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids])

    pieces = docs.select(exact_id(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        cut, "key string, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)
    return pieces.withColumn("key", F.col("key").cast("long")).withColumnRenamed("key", key)


def _fill_exactly(gap: int, free: Counter) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``; middling ones first, which spares the short."""
    def available(*parts: int) -> bool:
        return all(free[x] >= k for x, k in Counter(parts).items())

    if available(gap):
        return (gap,)
    for a in range(gap // 2, 0, -1):
        if free[a] and available(a, gap - a):
            return (gap - a, a)
    singles = sum(1 << x for x, n in free.items() if n and x < gap)
    pairs = 0
    for x, n in free.items():
        if n and x < gap:
            pairs |= singles << x
    for a in range(gap - 2, 0, -1):
        if free[a] and pairs >> (gap - a) & 1:
            for b in range((gap - a) // 2, 0, -1):
                if free[b] and available(a, b, gap - a - b):
                    return (a, gap - a - b, b)
    return None


def packing_plan(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and in how many sequences: (lengths, times) pairs."""
    free, plan = Counter({x: n for x, n in counts.items() if n}), []
    for longest in range(length, 0, -1):
        while free[longest] > 0:
            parts, gap = [longest], length - longest
            free[longest] -= 1
            while gap:
                if fill := _fill_exactly(gap, free):
                    parts += fill
                    free.subtract(fill)
                    break
                best = next((x for x in range(min(gap, longest), 0, -1) if free[x] > 0), 0)
                if not best:
                    break
                copies = min(free[best], gap // best)
                parts += [best] * copies
                free[best] -= copies
                gap -= copies * best
            used = Counter(parts)
            more = min(free[x] // k for x, k in used.items())
            for x, k in used.items():
                free[x] -= k * more
            plan.append((tuple(parts), 1 + more))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, pieces per sequence, first sequence, first offset) in order of rank."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: Counter = Counter()
    sequence = 0
    for parts, times in plan:
        offset = 0
        for x, k in Counter(parts).items():
            slots.setdefault(x, []).append((taken[x], k, sequence, offset))
            taken[x] += k * times
            offset += k * x
        sequence += times
    return {x: np.array(rows, np.int64) for x, rows in slots.items()}


def pack(pieces: DataFrame, length: int = 4096, buckets: int = 64) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to the given one.

    Pieces of one length are ranked in ``buckets`` parts, so a length that many share is
    no single task.  Repeated rows are pieces of their own.
    """
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset", "__bucket", "__before", "__rank")]
    dealt = pieces.select(*others, F.pmod(F.xxhash64(*[c for c in others if c != "ids"]), F.lit(buckets)).cast("int").alias("__bucket"))
    sizes = stored(dealt.groupBy("length", "__bucket").agg(F.count("*").alias("n")), "lengths")
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}  # at most ``length`` rows
    slots = _slots(packing_plan(counts, length))
    before = sizes.select("length", "__bucket", (F.sum("n").over(
        Window.partitionBy("length").orderBy("__bucket")) - F.col("n")).alias("__before"))
    within = Window.partitionBy("length", "__bucket").orderBy(*[c for c in others if c not in ("length", "ids")])
    ranked = (dealt.withColumn("__rank", F.row_number().over(within) - 1)
              .join(before, ["length", "__bucket"]).withColumn("__rank", F.col("__rank") + F.col("__before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        for x, rows in lengths.groupby(lengths).groups.items():
            at, rank = slots[x], ranks[rows].to_numpy()
            slot = at[np.searchsorted(at[:, 0], rank, side="right") - 1]
            nth = rank - slot[:, 0]
            out[lengths.index.get_indexer(rows)] = np.stack([slot[:, 2] + nth // slot[:, 1], slot[:, 3] + nth % slot[:, 1] * x], 1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("__place", place("length", "__rank")).select(*others, "__place.*")


def read_tokenizer(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """JSON text of a tokenizer: ``path``, or the file ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    docs = read_table(spark, source_dir, "documents")
    return pack(stored(tokenize(docs, read_tokenizer(tokenizer)), "pieces"))
