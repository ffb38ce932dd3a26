"""Quality rules: multivariate outliers among the statistics of documents.

Each document is described by a few shares (symbols, repeated words, repeated
lines, digits) and its mean word length.  For every language and source the
minimum-covariance-determinant estimate gives the centre and spread of the most
compact three quarters of its documents.  Few documents say little about their group, so
the fewer there are, the closer the estimate is drawn to that of their language, and
this to that of all documents.  A document whose Mahalanobis distance from the centre
is too large is rejected.

The estimate is found by concentration steps over the table of statistics: the
rows nearest to the present centre give the next centre and covariance.  Every
step is a grouped aggregation, so a source holding most rows is no single task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.llm.common import encode, read_table, stored

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_digits")
#: Smallest spread of each transformed statistic: differences below it say nothing about quality.
RESOLUTION = {"word_length": 0.12, "symbols": 0.25, "repeats": 0.5, "dup_lines": 0.5, "digits": 0.7}
DIMENSIONS = len(RESOLUTION)
#: So many documents weigh as much as what is known of the wider group.
PRIOR = 50
#: Parts into which the rows of every group are dealt for joins, since one group can hold most rows.
SALTS = 128


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Word, character, symbol and repetition counts of one text, in the order of STATISTICS."""
    data = encode(text)
    words = data.split()
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    characters = len(data) - int(seen[0x80:0xC0].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for start, window in enumerate(windows):
            if times[window] > 1:
                repeated += start + 3 - max(start, end)
                end = start + 3
    return (len(words), characters - int(seen[9:14].sum() + seen[32]), int(seen[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)), repeated, len(lines), int(seen[48:58].sum()))


@pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def statistics_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(x) for x in texts], columns=list(STATISTICS), dtype="int64")


def _vector(s: str) -> Column:
    """The transformed statistics in struct column ``s``; logarithms make their tails alike."""
    def share(part: str, whole: str, least: float) -> Column:
        return F.log(F.lit(least) + F.col(f"{s}.{part}") / F.greatest(F.col(f"{s}.{whole}"), F.lit(1)))

    return F.array(share("word_chars", "n_words", 0.1), share("n_symbols", "word_chars", 0.01),
                   share("n_repeat_words", "n_words", 0.05), share("n_dup_lines", "n_lines", 0.05),
                   share("n_digits", "word_chars", 0.02))


def _distance(vector: Column, center: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance; ``precision`` is the inverse covariance, row by row."""
    gap = [vector[i] - center[i] for i in range(DIMENSIONS)]
    terms = [precision[i * DIMENSIONS + j] * gap[i] * gap[j] * (1 if i == j else 2)
             for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]
    return sum(terms[1:], terms[0])


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance from first and second moments, one row per group."""
    floor = np.diag(np.square(list(RESOLUTION.values())))
    for rows in batches:
        out = []
        for key, n, first, second in zip(rows["__grp"], rows["n"], rows["first"], rows["second"], strict=True):
            mean = np.asarray(first, float)
            covariance = np.asarray(second, float).reshape(DIMENSIONS, DIMENSIONS) - np.outer(mean, mean)
            out.append((key, n, mean, np.linalg.inv(covariance + floor).ravel()))
        yield pd.DataFrame(out, columns=["__grp", "n", "center", "precision"])


def _level(keys: tuple[str, ...]) -> Column:
    """Name of a row's group by the given keys; NULL keys are told apart from fewer keys."""
    return F.concat(F.lit(f"{len(keys)} "), F.to_json(F.array(*[F.struct(F.col(k).cast("string").alias("k")) for k in keys])) if keys else F.lit(""))


def shrunk_estimates(levels: DataFrame, estimates: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group: (__grp, center, precision).

    ``levels`` has the array ``levels`` of the names of each group and its wider ones, the
    widest first.  A group of n rows has n parts of its own estimate and PRIOR parts of
    the next wider group's; that of all rows stands as it is.
    """
    def blend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batches:
            out = []
            for name, found in zip(groups["__grp"], groups["found"], strict=True):
                center, covariance = None, None
                for e in sorted(found, key=lambda e: e["level"]):
                    own = np.asarray(e["center"], float), np.linalg.inv(np.asarray(e["precision"], float).reshape(DIMENSIONS, DIMENSIONS))
                    weight = 1.0 if center is None else e["n"] / (e["n"] + PRIOR)
                    center, covariance = (x * weight + (0 if y is None else y) * (1 - weight) for x, y in zip(own, (center, covariance), strict=True))
                out.append((name, center, np.linalg.inv(covariance).ravel()))
            yield pd.DataFrame(out, columns=["__grp", "center", "precision"])

    each = levels.select(F.element_at("levels", -1).alias("of"), F.posexplode("levels").alias("level", "__grp"))
    return (each.join(estimates, "__grp").groupBy(F.col("of").alias("__grp"))
            .agg(F.collect_list(F.struct("level", "n", "center", "precision")).alias("found"))  # one for each level
            .mapInPandas(blend, "__grp string, center array<double>, precision array<double>"))


def _with_group(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their group ``__grp``; a group's rows are dealt over many tasks."""
    salted = rows.withColumn("__salt", F.monotonically_increasing_id() % SALTS)
    copies = groups.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, ["__grp", "__salt"], how).drop("__salt")


def robust_estimates(vectors: DataFrame, share: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant centre and inverse covariance of each group.

    ``vectors`` has ``__grp`` and ``v``.  Starts from medians and quartile ranges and
    takes ``steps`` concentration steps on the nearest ``share`` of each group's rows.
    """
    quartiles = [F.percentile_approx(F.col("v")[i], [0.25, 0.5, 0.75], 1000) for i in range(DIMENSIONS)]
    spread = list(RESOLUTION.values())
    start = vectors.groupBy("__grp").agg(F.count("*").alias("n"), F.array(*quartiles).alias("q"))
    zero = F.lit(0.0)
    estimates = start.select("__grp", "n", F.transform("q", lambda q: q[1]).alias("center"), F.array(*[
        1 / F.pow(F.greatest((F.col("q")[i][2] - F.col("q")[i][0]) / 1.349, F.lit(spread[i])), F.lit(2.0))
        if i == j else zero for i in range(DIMENSIONS) for j in range(DIMENSIONS)]).alias("precision"))
    second = F.array(*[F.avg(F.col("v")[i] * F.col("v")[j]) for i in range(DIMENSIONS) for j in range(DIMENSIONS)])
    for _ in range(steps):
        estimates = stored(estimates, "mcd")
        gap = _distance(F.col("v"), F.col("center"), F.col("precision"))
        nearest = (_with_group(vectors, estimates.drop("n")).groupBy("__grp")
                   .agg(F.count("*").alias("n"), F.percentile_approx(gap, share, 1000).alias("d_max")))
        limits = estimates.drop("n").join(nearest, "__grp")
        moments = (_with_group(vectors, limits).where(gap <= F.col("d_max")).groupBy("__grp")
                   .agg(F.first("n").alias("n"), F.array(*[F.avg(F.col("v")[i]) for i in range(DIMENSIONS)]).alias("first"),
                        second.alias("second")))
        estimates = moments.mapInPandas(_invert, "__grp string, n long, center array<double>, precision array<double>")
    return stored(estimates, "mcd")


def judge_documents(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("lang", "source"),
                    min_words: int = 50, max_repeat_percent: int = 50, max_distance: float = 7.0,
                    keep: tuple[str, ...] | None = None, name: str = "quality") -> DataFrame:
    """Statistics of every document and whether it is kept.

    Returns the columns ``keep`` (default: all) and the struct ``name``: the counts
    of STATISTICS, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows), ``distance`` and
    ``kept``.  Each group of ``keys`` has its own estimate, drawn to that of the wider
    groups.  If no document passes the base rules, ``distance`` is NULL.  A missing text
    counts as empty; NULL keys form a group of their own.  Repeated rows are judged
    alike.  An existing column ``name`` is replaced.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c != name]
    levels = F.array(*[_level(keys[:i]) for i in range(len(keys) + 1)])
    described = docs.select(*[F.col(f"`{c}`") for c in columns], levels.alias("__levels"), statistics_of(F.col(text)).alias("__s"))
    described = described.withColumn("__grp", F.element_at("__levels", -1))
    if keep is not None:  # few columns: keep the statistics instead of reading every text twice
        described = stored(described, "statistics")
    fails = ((F.col("__s.n_words") < min_words)
             | (F.col("__s.n_repeat_words") * 100 > F.col("__s.n_words") * max_repeat_percent))
    vectors = described.where(~fails).select(F.explode("__levels").alias("__grp"), _vector("__s").alias("v"), F.col("__levels").alias("levels"))
    if keep is None:
        vectors = stored(vectors, "vectors")
    estimates = shrunk_estimates(vectors.select("levels").distinct(), robust_estimates(vectors.drop("levels")))
    best = stored(estimates.select("__grp", F.struct("center", "precision").alias("__best")), "estimates")
    matched = _with_group(described, best, "left")
    best = F.col("__best")
    distance = F.sqrt(_distance(_vector("__s"), best["center"], best["precision"]))
    kept = ~fails & (F.coalesce(distance, F.lit(0.0)) <= max_distance)
    return matched.select(*[F.col(f"`{c}`") for c in columns], F.struct(
        "__s.*", fails.alias("base_failed"), distance.alias("distance"), kept.alias("kept")).alias(name))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the outlier verdict of every document."""
    judged = judge_documents(read_table(spark, source_dir, "documents"), keep=("doc_id",))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")])
