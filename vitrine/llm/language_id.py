"""Language of texts, by error-correcting output codes.

Every language gets a codeword of bits, and a linear classifier on byte n-grams learns
each bit.  Decoding weighs the loss of each bit's classifier by how well it told the
training texts apart, and takes the codeword with the least total.  A few wrong bits
don't change the result, and a small lead over the second codeword marks a doubtful one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import encode, fold, read_table

FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS
ORDERS = (1, 2, 3)
UNKNOWN = "und"


def codewords(classes: int, seed: int = 5) -> np.ndarray:
    """A row of -1 and 1 for each class.

    Up to 6 classes have all columns that split them in two; more have the best of
    many random codes, by the least distance between two rows.
    """
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 6:
        columns = [[1 if k >> i & 1 else -1 for i in range(classes)] for k in range(1, 1 << (classes - 1))]
        return np.array(columns, float).T
    bits, rng, best = 8 + 4 * int(np.ceil(np.log2(classes))), np.random.default_rng(seed), (-1.0, None)
    for _ in range(200):
        code = rng.choice((-1.0, 1.0), (classes, bits))
        apart = (bits - (code @ code.T)[np.triu_indices(classes, 1)]).min()
        if apart > best[0] and (abs(code.sum(0)) < classes).all():
            best = (apart, code)
    return best[1]


def ngrams(text: str) -> np.ndarray:
    """Hashed byte n-grams of a whole text in lower case, with white space and digits as one space."""
    data = np.frombuffer(encode(f" {text.lower()} "), np.uint8).astype(np.uint32)
    data[(data < 65)] = 32
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
    parts, grams = [], np.zeros(len(data), np.uint32)
    for order in ORDERS:
        if len(data) < order:
            break
        grams = (grams[:len(data) - order + 1] << np.uint32(8)) | data[order - 1:]
        parts.append(((grams + np.uint32(order)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS))
    return np.concatenate(parts)


@dataclass
class Model:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # a row per feature, a column per bit
    trust: np.ndarray  # of each bit

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its share of the decoding weight from 0 to 1, and whether a second language is nearly as close."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        margins = np.tanh(self.weights[ngrams(text)].mean(0) * 4)
        loss = (np.maximum(0, 1 - self.code * margins) * self.trust).sum(1) / self.trust.sum()
        near = np.exp(-12 * (loss - loss.min()))
        share = near / near.sum()
        best = int(share.argmax())
        return self.languages[best], float(share[best]), bool(share[best] < 0.6)


def fit(samples: list[tuple[np.ndarray, str]], epochs: int = 30, rate: float = 20.0) -> Model:
    """Fit a logistic classifier for each bit on (n-grams, language) pairs, all languages weighing the same."""
    languages = sorted({y for _, y in samples})
    code = codewords(len(languages))
    if not languages:
        return Model([], code, np.zeros((FEATURES, 1)), np.ones(1))
    index = np.array([languages.index(y) for _, y in samples])
    shares = np.stack([np.bincount(x, minlength=FEATURES) / len(x) for x, _ in samples]).astype(np.float32)
    spread = np.sqrt(shares.mean(0) + 1e-5)  # frequent n-grams would drown the rest
    scaled, target = shares / spread, code[index]
    balance = (1 / np.bincount(index))[index][:, None] / len(languages)
    weights = np.zeros((FEATURES, code.shape[1]), np.float32)
    for _ in range(epochs):
        pull = balance * target / (1 + np.exp(np.clip(target * (scaled @ weights) * 4, -30, 30)))
        weights += rate * (scaled.T @ pull).astype(np.float32)
    right = ((scaled @ weights) * target > 0).mean(0)
    return Model(languages, code, weights / spread[:, None], np.maximum(right - 0.5, 0.01))


def train(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", lang: str = "lang",
          max_per_language: int = 150) -> Model:
    """Learn from at most ``max_per_language`` documents of each language, and a short passage of each.

    ``usable`` chooses the rows that may be learned from.  Texts without a letter and
    rows without a language aren't learned from.
    """
    rows = docs.where(usable & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(key).cast("long").alias("id"), F.col(lang).cast("string").alias("lang"))
    languages = [r[0] for r in rows.select("lang").distinct().collect()]
    if not languages:
        return fit([])
    chosen = [rows.where(F.col("lang") == x).orderBy(F.xxhash64("id"), "id").limit(max_per_language) for x in languages]
    sample = chosen[0]
    for part in chosen[1:]:
        sample = sample.union(part)
    # No more rows than max_per_language for each language, so the broadcast and what returns are bounded.
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    found = texts.join(F.broadcast(sample.distinct()), ["id", "lang"]).where("text IS NOT NULL").select(
        "id", "lang", "text")

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            out = []
            for i, y, whole in zip(part["id"], part["lang"], part["text"], strict=True):
                words, chance = whole.split(), zlib.crc32(encode(whole))
                start = (chance >> 8) % max(1, len(words) - 2)
                for piece in (whole, " ".join(words[start:start + 2 + chance % 12])):
                    values, counts = np.unique(ngrams(piece), return_counts=True)
                    out.append((i, y, values.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()))
            yield pd.DataFrame(out, columns=["id", "lang", "grams", "counts"])

    rows = found.mapInPandas(described, "id long, lang string, grams binary, counts binary").collect()
    rows.sort(key=lambda r: (r.lang, r.id or 0, r.grams))
    return fit([(np.repeat(np.frombuffer(r.grams, np.int32), np.frombuffer(r.counts, np.int32)), r.lang) for r in rows])


def predict_language(model: Model) -> callable:
    """A column function: text to a struct of lang_pred, score and ambiguous."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # FEATURES times the bits: a fixed size

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(x) for x in texts], columns=["lang_pred", "score", "ambiguous"])

    return predict


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    predict = predict_language(train(docs, ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")
