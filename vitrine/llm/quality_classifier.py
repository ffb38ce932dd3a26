"""Text quality classifier: a linear support vector machine on naive Bayes features.

A text is the set of its distinct byte n-grams, hashed to a fixed number of
features.  Each feature is scaled by the log ratio of its smoothed counts in the
two classes, and a linear hinge-loss model is fitted to the scaled indicators by
dual coordinate descent.  Training uses a bounded sample of labelled documents;
every document is scored over its whole text.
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

FEATURE_BITS = 18
ORDERS = (1, 2, 3, 4)
#: Documents with a lower probability of high quality are marked as bad.
GOOD = 0.7


class Features:
    """Distinct hashed byte n-grams of texts."""

    def __init__(self) -> None:
        self.last = np.zeros(1 << FEATURE_BITS, np.int64)

    def of(self, text: str | None) -> np.ndarray:
        data = np.frombuffer(b" ".join(encode(text).lower().split()), np.uint8).astype(np.uint32)
        parts, grams = [], np.zeros(len(data), np.uint32)
        for order in ORDERS:
            if len(data) < order:
                break
            grams = (grams[:len(data) - order + 1] << 8) | data[order - 1:]
            parts.append(((grams + np.uint32(order)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS))
        if not parts:
            return np.zeros(0, np.int32)
        found = np.concatenate(parts)
        places = np.arange(len(found))
        self.last[found] = places  # of equal features only the last keeps its place
        return found[self.last[found] == places].astype(np.int32)


@dataclass
class Model:
    """Feature weights, and the logistic scale that turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -30, 30))))

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / max(1.0, len(found)) ** 0.5) + self.bias


def _calibrate(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the margins, with smoothed targets, by Newton steps."""
    target = np.where(labels > 0, 0.99, 0.01)
    design = np.stack([margins, np.ones(len(margins))], 1)
    beta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weights * (p - target)) + 1e-3 * beta
        curve = (design * (weights * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def fit(samples: list[tuple[np.ndarray, int]], class_sizes: dict[int, int], cost: float = 1.0,
        epochs: int = 12, seed: int = 7) -> Model:
    """Fit on (feature set, label 0 or 1) pairs; ``class_sizes`` are the classes' true counts.

    With only one class, or none, every text gets that class's smoothed share.
    """
    labels = np.array([1 if y else -1 for _, y in samples])
    share = (class_sizes.get(1, 0) + 1) / (sum(class_sizes.values()) + 2)
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(1 << FEATURE_BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = {y: np.ones(1 << FEATURE_BITS) for y in (-1, 1)}
    for (found, _), y in zip(samples, labels, strict=True):
        counts[y][found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    # Each row: its scaled indicators, of length about one, and a constant feature for the bias.
    rows = [(found, ratio[found] / max(1.0, len(found)) ** 0.5) for found, _ in samples]
    norms = np.array([values @ values + 1 for _, values in rows])
    dual, w, bias = np.zeros(len(rows)), np.zeros(1 << FEATURE_BITS), 0.0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            found, values = rows[i]
            gradient = labels[i] * (w[found] @ values + bias) - 1 + dual[i] / (2 * cost)
            new = max(0.0, dual[i] - gradient / (norms[i] + 1 / (2 * cost)))
            if new != dual[i]:
                change = (new - dual[i]) * labels[i]
                w[found] += change * values
                bias += change
                dual[i] = new
    model = Model(w * ratio, bias, 1.0, 0.0)
    margins = np.array([model.margin(found) for found, _ in samples])
    per_class = {y: class_sizes.get(int(y > 0), 0) / max(1, int((labels == y).sum())) for y in (-1, 1)}
    weights = np.array([per_class[y] for y in labels.tolist()])
    model.slope, model.offset = _calibrate(margins, labels, weights / weights.mean())
    return model


def _passage(text: str) -> str:
    """3 to 42 consecutive words of a text, at a place that depends on the text alone."""
    words = text.split()
    chance = zlib.crc32(encode(text))
    start = (chance >> 8) % max(1, len(words) - 2)
    return " ".join(words[start:start + 3 + chance % 40])


def train(docs: DataFrame, labels: DataFrame, usable: Column, text: str = "text", key: str = "doc_id",
          label: str = "quality", max_per_class: int = 2000) -> Model:
    """Fit on at most ``max_per_class`` labelled documents of each class.

    ``usable`` chooses the rows that may be learned from.  The sample is the same for
    the same ids whatever the partitions.  A short passage of each document is learned
    as well, so that short texts are judged by what they hold and not by their length.  NULL ids, labels and texts are not learned from.
    """
    marked = labels.where(usable & F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, label)
    sizes = {r[0]: r[1] for r in marked.groupBy(label).count().collect()}
    chosen = [marked.where(F.col(label) == y).orderBy(F.xxhash64(key), key).limit(max_per_class) for y in (0, 1)]
    sample = chosen[0].unionByName(chosen[1]).dropDuplicates([key])
    texts = docs.select(key, F.col(text).alias("__text")).where("__text IS NOT NULL")

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features()
        for rows in batches:
            found = [(y, i, features.of(x).tobytes()) for y, i, text in zip(rows[label], rows[key], rows["__text"], strict=True)
                     for x in (text, _passage(text))]
            yield pd.DataFrame(found, columns=["label", "id", "found"])

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = sorted(zip(rows["id"], rows["found"], rows["label"], strict=True), key=lambda r: r[:2])
        model = fit([(np.frombuffer(found, np.int32), y) for _, found, y in rows], sizes)
        return pd.DataFrame([(model.weights.tobytes(), model.bias, model.slope, model.offset)], columns=["weights", "bias", "slope", "offset"])

    # One task gets at most 4 * max_per_class rows, and half as many ids are broadcast.  Only the model returns.
    found = (texts.join(F.broadcast(sample), key).select(key, label, "__text")
             .mapInPandas(described, "label int, id long, found binary").groupBy()
             .applyInPandas(fitted, "weights binary, bias double, slope double, offset double").first())
    return Model(np.frombuffer(found.weights), found.bias, found.slope, found.offset) if found else fit([], sizes)


def quality_score(model: Model) -> callable:
    """A column function: text to the probability, 0 to 1, that its label is 1."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # one float per feature: a fixed size

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features, known = Features(), shared.value
        for texts in parts:
            yield pd.Series([known.probability(features.of(x)) for x in texts], dtype="float64")

    return score


def document_quality_scores(spark: SparkSession, source_dir: str, threshold: float = GOOD) -> DataFrame:
    """Quality probability of every document, learned from three quarters of the labels."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    score = quality_score(train(docs, read_table(spark, source_dir, "labels"), ~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
