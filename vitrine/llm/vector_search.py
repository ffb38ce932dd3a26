"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

Candidates are dealt into blocks.  A block keeps a sorted list of its vectors for each
dimension and, for a query, reads all lists from the end that scores highest.  The
values where it stands bound the score of every vector not yet met, so it stops as soon
as that bound is below the k-th best score.  The blocks' best are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.common import read_table, stored


class SortedLists:
    """Vectors of whole numbers with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k highest (score, id), without the query's own id; ties go to smaller ids."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        upward, weights = query[used] < 0, query[used]
        scores = np.full(n, np.iinfo(np.int64).min)
        met = np.zeros(n, bool)
        met[self.ids == own] = True
        best, depth, step = np.zeros(0, np.int64), 0, max(8, 2 * k)
        while depth < n:
            rows = np.arange(depth, min(n, depth + step))
            if len(used):
                new = np.concatenate([self.order[rows if up else n - 1 - rows, d] for d, up in zip(used, upward, strict=True)])
                new = np.unique(new[~met[new]])
                last = rows[-1]
                bound = int(np.where(upward, self.values[last, used], self.values[n - 1 - last, used]) @ weights)
            else:  # every score is 0
                new, bound = np.flatnonzero(~met), -1
            met[new] = True
            scores[new] = self.vectors[new] @ query
            pool = np.concatenate([best, new])
            best = pool[np.lexsort((pool, -scores[pool]))[:k]]
            if len(best) == k and bound < scores[best[-1]]:
                break
            depth, step = depth + step, 2 * step
        return [(int(scores[i]), int(self.ids[i])) for i in best]


def top_inner_products(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "vector", k: int = 10,
                       block: int = 8192, query_block: int = 4096) -> DataFrame:
    """The k candidates with the highest inner product for every query: (query_id, rank, key, score).

    Vectors are arrays of whole numbers; the result is exact while scores fit into 64
    bits.  Only vectors of equal length are compared; NULL ids and vectors take no part,
    nor does a query's own id.  Of queries that share an id, one is used; repeated
    candidates are ranked one by one.
    """
    found, asked = (df.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
                    .select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), F.size(vector).alias("size"))
                    for df in (vectors, queries.dropDuplicates([key])))
    parts, asked_parts = (-(-df.count() // size) or 1 for df, size in ((found, block), (asked, query_block)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id", F.lit(own)), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    def search(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(asking):
            lists = SortedLists(candidates["id"].to_numpy(), np.stack(candidates["v"].to_list()).astype(np.int64))
            for own, query in zip(asking["id"], asking["v"], strict=True):
                out += [(own, other, score) for score, other in lists.top(own, np.asarray(query, np.int64), k)]
        return pd.DataFrame(out, columns=["query_id", "id", "score"], dtype="int64")

    keys = ["size", "block", "asked"]
    best = (dealt(found, "block", parts, "asked", asked_parts).groupBy(keys)
            .cogroup(dealt(asked, "asked", asked_parts, "block", parts).groupBy(keys))
            .applyInPandas(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def whole_numbers(vectors: DataFrame, name: str = "embedding", scale: int = 1024) -> DataFrame:
    """Add ``vector``: the components of ``name`` times ``scale``, rounded down.

    Rows whose vector is NULL, or holds a NULL or a component that isn't finite, are left out.
    """
    bad = F.exists(name, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(name, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(name).isNotNull() & ~bad).withColumn("vector", whole)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all embeddings."""
    vectors = stored(whole_numbers(read_table(spark, source_dir, "embeddings")).select("vec_id", "vector"), "vectors")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
