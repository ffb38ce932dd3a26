"""SentencePiece encoding by a max-plus parallel scan, and decoding.

The best segmentation of a text is the path of pieces with the highest total score.
A long text is cut into chunks that are searched in parallel.  A piece may reach over a
chunk's end, so each chunk yields a matrix: the best score from every number of
characters already covered on entry to every number covered beyond its end.  Such
matrices combine associatively, with maximum for sum and sum for product.  Their
product says how the best path enters and leaves each chunk, and the chunks are then
traced back independently.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.llm.common import read_table, stored

SPACE = "▁"
#: Score of a character that no piece covers; it becomes the pieces of its bytes.
NO_PIECE = -100.0
NEVER = float("-inf")
#: Spaces and the characters after them, up to the next space.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words whose ids a task remembers; it starts anew beyond.
REMEMBERED = 600_000
#: Words that are searched together, and characters of the longest word among them.
TOGETHER, LONG_WORD = 4_000, 64
#: Documents that are handed on at a time.
FEW = 500


def spellings(model: bytes) -> list[bytes]:
    """UTF-8 bytes that each id of a SentencePiece model stands for."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    return [bytes([int(sp.id_to_piece(i)[3:-1], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).encode() for i in range(sp.vocab_size())]


def decode(ids: list[int], spelled: list[bytes], part: int = 0) -> str:
    """The text of ids: pieces joined, with spaces for their marks, without the one that leads the first part."""
    text = b"".join(map(spelled.__getitem__, ids)).decode("utf-8", "surrogatepass").replace(SPACE, " ")
    return text if part else text[1:]


class Pieces:
    """Pieces of a SentencePiece model with scores that add up.

    The model's merge ranks are turned into log probabilities by Zipf's law, so a common
    piece costs less than a rare one and fewer pieces cost less than many.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        ranked = sorted(plain, key=lambda i: (-sp.get_score(i), i))
        texts = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        self.found = {texts[i]: (-float(np.log(rank + 10)), i) for rank, i in enumerate(ranked)}
        self.bytes = {int(texts[i][3:-1], 16): i for i in range(sp.vocab_size()) if sp.is_byte(i)}
        self.longest = max(map(len, self.found))
        #: Whether no piece has a space after another character: then all paths meet before each word.
        self.by_word = all(SPACE not in text.lstrip(SPACE) for text in self.found)
        #: Scores of pieces, and minus infinity for texts that only begin one.
        self.starts = {text[:k]: -np.inf for text in self.found for k in range(1, len(text))}
        self.starts.update((text, score) for text, (score, _) in self.found.items())
        self.words: dict[str, bytes] = {}
        # The beginnings as a tree: a node and the next character lead to a longer beginning.
        number = {text: node for node, text in enumerate(["", *self.starts])}
        steps = np.array([number[text[:-1]] << 21 | ord(text[-1]) for text in self.starts], np.int64)
        order = np.argsort(steps)
        self.steps, self.reached = steps[order], order.astype(np.int32) + 1
        self.node_scores = np.array([-np.inf, *self.starts.values()])
        self.node_ids = np.array([-1, *(self.found.get(text, (0, -1))[1] for text in self.starts)], np.int32)
        self.byte_ids = np.array([self.bytes.get(b, -1) for b in range(256)], np.int32)

    def search(self, text: str, size: int, entry: int) -> tuple[list[float], list[int]]:
        """Best scores of all places when the first ``entry`` characters are covered, and where their last piece starts.

        Pieces start before ``size`` and may end after it, up to the end of ``text``; a
        lone character always is one.
        """
        n, known = len(text), self.starts
        scores, back = [NEVER] * (n + 1), [-1] * (n + 1)
        scores[entry] = 0.0
        for at in range(entry, size):
            here = scores[at]
            if here == NEVER:
                continue
            for end in range(at + 1, n + 1):
                score = known.get(text[at:end])
                if score is None:  # no piece starts so
                    break
                if here + score > scores[end]:
                    scores[end], back[end] = here + score, at
            if here + NO_PIECE > scores[at + 1]:
                scores[at + 1], back[at + 1] = here + NO_PIECE, at
        return scores, back

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Best score from each number of characters covered on entry to each number covered beyond ``size``.

        Where no piece reaches into the next word, all paths meet before a word, so what
        follows the first one that every entry reaches is searched once.
        """
        out = np.full((self.longest, self.longest), -np.inf)
        meet = re.compile(f"(?<!{SPACE}){SPACE}").search(text, self.longest, size) if self.by_word else None
        if meet:
            at = meet.start()
            rest = self.search(text[at:], size - at, 0)[0][size - at:][:self.longest]
            for entry in range(self.longest):
                out[entry, :len(rest)] = self.search(text[:at], at, entry)[0][at] + np.array(rest)
            return out
        for entry in range(min(self.longest, len(text) + 1)):
            scores = self.search(text, size, entry)[0][max(size, entry):][:self.longest]
            at = max(0, entry - size)
            out[entry, at:at + len(scores)] = scores
        return out

    def trace(self, text: str, entry: int, beyond: int, size: int | None = None) -> list[int]:
        """Ids of the best path from ``entry`` to ``beyond`` characters after ``size``."""
        size = len(text) if size is None else size
        back, at, spans = self.search(text, size, entry)[1], size + beyond, []
        while at > entry:
            spans.append(text[back[at]:at])
            at = back[at]
        ids = []
        for piece in reversed(spans):
            ids += [self.found[piece][1]] if piece in self.found else [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        return ids

    def trace_words(self, words: list[str]) -> list[bytes]:
        """Ids of the best path of each word, as ``trace`` finds them, for many short words at once."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")  # the words that reach a place come first
        words, sizes = [words[i] for i in order], sizes[order]
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        room = np.repeat(starts + sizes, sizes) - np.arange(len(chars))
        # For every place, the pieces that start there, by their length.
        scores = np.full((self.longest, len(chars)), -np.inf)
        nodes = np.zeros((self.longest, len(chars)), np.int32)
        at, node = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        for k in range(self.longest):
            inside = room[at] > k
            at, node = at[inside], node[inside]
            step = node << 21 | chars[at + k]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            found = self.steps[place] == step
            at, node = at[found], self.reached[place[found]].astype(np.int64)
            scores[k, at], nodes[k, at] = self.node_scores[node], node
        lone = scores[0] == -np.inf
        scores[0, lone] = NO_PIECE
        # The best score up to each place of all words, and the length of the last piece there.
        reach = np.bincount(sizes, minlength=1)[::-1].cumsum()[::-1]
        best = np.zeros((len(reach), len(words)))
        last = np.zeros((len(reach), len(words)), np.int8)
        for end in range(1, len(reach)):
            n = reach[end]
            top, back = np.full(n, -np.inf), np.zeros(n, np.int8)
            for k in range(min(self.longest, end), 0, -1):
                score = best[end - k, :n] + scores[k - 1].take(starts[:n] + (end - k))
                np.copyto(back, k, where=score > top)
                np.maximum(top, score, out=top)
            best[end, :n], last[end, :n] = top, back
        lengths, which, end = np.zeros(len(chars), np.int64), np.arange(len(words)), sizes.copy()
        while len(which):
            k = last[end[which], which]
            end[which] -= k
            lengths[starts[which] + end[which]] = k
            which = which[end[which] > 0]
        begin = np.flatnonzero(lengths)
        ids, spelled = self.node_ids[nodes[lengths[begin] - 1, begin]], lone[begin] & (lengths[begin] == 1)
        rest = "".join(map(text.__getitem__, begin[spelled])).encode("utf-8", "surrogatepass")
        code = chars[begin]
        counts = np.where(spelled, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), 1)
        ids = np.repeat(ids, counts)
        ids[np.repeat(spelled, counts)] = self.byte_ids[np.frombuffer(rest, np.uint8)]
        cuts = 4 * np.append(0, np.cumsum(counts))[np.searchsorted(begin, np.append(starts, len(chars)))]
        data, out = ids.tobytes(), [b""] * len(words)
        for i, low, high in zip(order.tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            out[i] = data[low:high]
        return out

    def learn(self, words: set[str]) -> None:
        """Remembers the ids of new words."""
        short = [w for w in words if len(w) <= LONG_WORD]
        for at in range(0, len(short), TOGETHER):
            part = short[at:at + TOGETHER]
            self.words.update(zip(part, self.trace_words(part), strict=True))
        self.words.update((w, array("i", self.trace(w, 0, 0)).tobytes()) for w in words if len(w) > LONG_WORD)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts; word by word where no piece reaches into the next word, each distinct word once."""
        if not self.by_word:
            return [np.array(self.trace(text, 0, 0), np.int32) for text in texts]
        known, out = self.words, []
        if len(known) > REMEMBERED:
            known.clear()
        for at in range(0, len(texts), 50):  # few enough to stay in the processor's cache
            split = [WORD.findall(text) for text in texts[at:at + 50]]
            found = [[*map(known.get, words)] for words in split]
            missing = [[i for i, ids in enumerate(parts) if ids is None] for parts in found]
            self.learn({words[i] for words, new in zip(split, missing, strict=True) for i in new})
            for words, parts, new in zip(split, found, missing, strict=True):
                for i in new:
                    parts[i] = known[words[i]]
                out.append(np.frombuffer(b"".join(parts), np.int32))
        return out


def normalized(text: str) -> str:
    """Spaces as marks, with one before the text.  Other characters stay, so decoding gives the text back."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product of two matrices."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", chunk: int = 65_536) -> DataFrame:
    """Token ids of every document in parts: (key, row, parts, part, ids), in order of ``part``.

    Texts of up to ``chunk`` characters are one part; longer ones have a part for each
    chunk, searched in parallel.  A missing or empty text has one part without ids.
    The mark U+2581 itself decodes as a space.  Repeated rows are encoded one by one;
    ``row`` tells them apart, and ``parts`` is the number of a row's parts.
    """
    spark = docs.sparkSession
    shared, reach = spark.sparkContext.broadcast(model), Pieces(model).longest
    rows = docs.select(F.col(key).cast("string").alias("key"), F.monotonically_increasing_id().alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    short = F.length("text") <= chunk

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(shared.value)
        for batch in batches:
            for at in range(0, len(batch), FEW):
                part = batch[at:at + FEW]
                yield pd.DataFrame({"key": part["key"], "row": part["row"], "parts": 1, "part": 0, "ids": pieces.encode([*map(normalized, part["text"])])})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Chunks with the characters after them that a piece may reach."""
        for part in batches:
            for name, row, value in zip(part["key"], part["row"], part["text"], strict=True):
                value = normalized(value)
                yield pd.DataFrame([(name, row, k, min(chunk, len(value) - at), value[at:at + chunk + reach])
                                    for k, at in enumerate(range(0, len(value), chunk))], columns=["key", "row", "part", "size", "text"])

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(shared.value)
        for part in batches:
            part["text"] = [x[:n + pieces.longest - 1] for x, n in zip(part["text"], part["size"], strict=True)]
            yield part.assign(matrix=[pieces.matrix(x, n).ravel() for x, n in zip(part["text"], part["size"], strict=True)])

    def entries(group: pd.DataFrame) -> pd.DataFrame:
        """Where the best path enters and leaves each chunk: one small matrix for each, no text."""
        group = group.sort_values("part")
        width = int(len(group["matrix"].iloc[0]) ** 0.5)
        matrices = [np.asarray(m).reshape(width, width) for m in group["matrix"]]
        # after[k]: best score from each entry of chunk k to the text's end
        after = [np.where(np.arange(width) == 0, 0.0, -np.inf)]
        for m in reversed(matrices):
            after.append(product(m, after[-1][:, None])[:, 0])
        after.reverse()
        at, out = 0, []
        for k, m in enumerate(matrices):
            leave = int(np.argmax(m[at] + after[k + 1]))
            out.append((at, leave))
            at = leave
        return group[["row", "part"]].assign(parts=len(group), enter=[x for x, _ in out], leave=[y for _, y in out])

    def traced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(shared.value)
        for part in batches:
            ids = [pieces.trace(x, a, b, n) for x, a, b, n in zip(part["text"], part["enter"], part["leave"], part["size"], strict=True)]
            yield part[["key", "row", "parts", "part"]].assign(ids=ids)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a given number stays, so few large chunks get a task each
    chunks = stored(rows.where(~short).mapInPandas(cut, "key string, row long, part int, size int, text string").repartition(tasks, "row", "part")
                    .mapInPandas(measured, "key string, row long, part int, size int, text string, matrix array<double>"), "chunks")
    paths = chunks.select("row", "part", "matrix").groupBy("row").applyInPandas(entries, "row long, part int, parts int, enter int, leave int")
    result = "key string, row long, parts int, part int, ids array<int>"
    encoded = rows.where(short).mapInPandas(whole, result).unionByName(
        chunks.drop("matrix").join(paths, ["row", "part"]).mapInPandas(traced, result))
    return encoded.withColumn("key", F.col("key").cast(docs.schema[key].dataType)).withColumnRenamed("key", key)


def decode_parts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add the text of each part's ids as column ``text``; no part ends within a character."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = spellings(shared.value)
        for batch in batches:
            for at in range(0, len(batch), FEW):
                rows = batch.slice(at, FEW)
                texts = [decode(ids.values.to_pylist(), spelled, part) for ids, part in zip(rows["ids"], rows["part"].to_pylist(), strict=True)]
                yield rows.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decoded, StructType([*encoded.schema, StructField("text", StringType())]))


def decode_texts(encoded: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """Texts of encoded documents: (key, text), one for each encoded row.  Only texts of several parts are shuffled."""
    texts = decode_parts(encoded, model).drop("ids")
    ordered = F.array_sort(F.collect_list(F.struct("part", "text")))
    joined = texts.where("parts > 1").groupBy("row").agg(F.first(key).alias(key), F.concat_ws("", ordered["text"]).alias("text"))
    return texts.where("parts = 1").select(key, "text").union(joined.select(key, "text"))


def read_model(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Bytes of a SentencePiece model: ``path``, or the file ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, in parts of at most 65536 characters, and the text that each part's ids decode to."""
    data = read_model(model)
    return decode_parts(encode_texts(read_table(spark, source_dir, "documents"), data), data).select("doc_id", "part", "ids", "text")
