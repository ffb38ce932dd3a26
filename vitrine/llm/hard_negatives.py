"""Hard negatives for contrastive training, from blocks in Hilbert-curve order.

Vectors are written along a Hilbert curve through all dimensions, cut into blocks, one
Parquet folder each.  A zone map keeps the least and greatest value of every dimension
of a block.  Interval arithmetic then bounds the inner products that an anchor can reach
in a block, so an anchor reads only blocks that can hold its positives, and later only
those that can hold scores inside the windows below its positives' scores.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.common import read_table, stored
from vitrine.llm.vector_search import whole_numbers
from vitrine.session import shared_dir


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row of ``cells`` (whole numbers of ``bits`` bits, one a dimension) on the Hilbert curve.

    Places are byte strings, ordered as the curve runs.
    """
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:  # undo the turns of each level's sub-cubes
        below = level - 1
        for i in range(len(x)):
            inside = (x[i] & level) > 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(inside, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):  # Gray code to number
        x[i] ^= x[i - 1]
    turn, level = np.zeros(x.shape[1], np.int64), top
    while level > 1:
        turn ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    planes = np.stack([(x >> b) & 1 for b in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, exact while they fit into 64 bits."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:  # sums of doubles are exact, and faster
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def best(ids: np.ndarray, scores: np.ndarray, fit: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among the fit rows; ties go to smaller ids."""
    found = np.flatnonzero(fit)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
    return found[np.lexsort((ids[found], -scores[found]))[:k]]


class CurveBlocks:
    """Vectors (id, label, v) in blocks along the curve, with their zone maps."""

    def __init__(self, rows: DataFrame, block: int, bits: int = 2) -> None:
        spark = rows.sparkSession
        size = F.expr("size(v)")
        n, self.width = rows.agg(F.count(F.lit(1)), F.max(size)).first()
        spread = rows.select(F.posexplode("v").alias("d", "x")).groupBy("d").agg(F.avg("x").alias("mean"), F.stddev("x").alias("sd"))
        spread = {r.d: (r.mean, r.sd or 1.0) for r in spread.collect()}  # one row for each dimension
        mean, sd = (np.array([spread[d][i] for d in range(self.width or 0)]) for i in (0, 1))
        half = 1 << (bits - 1)

        @F.pandas_udf("binary")
        def place(vectors: pd.Series) -> pd.Series:
            x = (np.stack(vectors.to_list()) - mean) / sd if len(vectors) else np.zeros((0, len(mean)))
            return pd.Series(hilbert_keys(np.clip(np.floor(x) + half, 0, 2 * half - 1), bits))

        self.path = f"{shared_dir(spark)}/curve-blocks-{uuid.uuid4().hex}"
        padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(self.width or 0) - size))
        curve = stored(rows.withColumn("v", padded).withColumn("place", place("v")), "curve")
        ordered = curve.repartitionByRange(max(1, -(-n // block)), "place", "id").withColumn("block", F.spark_partition_id())
        ordered.drop("place").write.partitionBy("block").parquet(self.path)
        self.rows = spark.read.schema("id long, label int, v array<long>, block int").parquet(self.path) if n else rows.withColumn("block", F.lit(0))

        def extremes(batches):
            for batch in batches:
                for block, part in batch.groupby("block"):
                    v = np.stack(part["v"].to_list())
                    yield pd.DataFrame({"block": [block], "low": [v.min(0)], "high": [v.max(0)]})

        def merged(parts: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"block": parts["block"][:1], "low": [np.stack(parts["low"].to_list()).min(0)],
                                 "high": [np.stack(parts["high"].to_list()).max(0)]})

        zone = "block int, low array<long>, high array<long>"
        self.zones = stored(self.rows.select("block", "v").mapInPandas(extremes, zone).groupBy("block").applyInPandas(merged, zone), "zones")

    def reachable(self, anchors: DataFrame, group: int = 4096) -> DataFrame:
        """Bounds of the scores that each anchor can reach in each block: (id, part, block, least, most)."""
        def bounds(asking: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
            if not len(asking) or not len(zones):
                return pd.DataFrame(columns=["id", "part", "block", "least", "most"])
            v, low, high = (np.stack(s.to_list()) for s in (asking["v"], zones["low"], zones["high"]))
            up, down = np.maximum(v, 0), np.minimum(v, 0)
            return pd.DataFrame({"id": np.repeat(asking["id"].to_numpy(), len(zones)), "part": np.repeat(asking["part"].to_numpy(), len(zones)),
                                 "block": np.tile(zones["block"].to_numpy(), len(asking)),
                                 "least": (products(up, low) + products(down, high)).ravel(), "most": (products(up, high) + products(down, low)).ravel()})

        parts = anchors.agg(F.max("part")).first()[0] or 0
        zones = self.zones.withColumn("zone_part", F.floor(F.col("block") / group).cast("int"))
        zone_parts = (zones.agg(F.max("zone_part")).first()[0] or 0)
        each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n)))
        return stored(anchors.withColumn("zone_part", each(zone_parts)).groupBy("part", "zone_part")
                      .cogroup(zones.withColumn("part", each(parts)).groupBy("part", "zone_part"))
                      .applyInPandas(bounds, "id long, part int, block int, least long, most long"), "reach")

    def search(self, anchors: DataFrame, reads: DataFrame, find, schema: str) -> DataFrame:
        """Runs ``find(anchor, ids, labels, scores)`` for each anchor and block of ``reads`` (id, part, block)."""
        columns = [c.strip().split(" ")[0] for c in schema.split(",")]

        def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(rows) and len(asking):
                ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
                scores = products(np.stack(asking["v"].to_list()), np.stack(rows["v"].to_list()))
                for anchor, own in zip(asking.itertuples(), scores, strict=True):
                    out += find(anchor, ids, labels, own)
            return pd.DataFrame(out, columns=columns)

        wanted = self.rows.join(reads.select("block", "part").distinct(), "block")
        asked = anchors.join(reads.select("id", "block"), "id")
        return wanted.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(compare, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   block: int = 8192, group: int = 2048) -> DataFrame:
    """Hard negatives for each anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables hold (id, label, v), vectors of whole numbers; rows with a NULL take no
    part, and shorter vectors end in zeros.  An anchor's positives are the rows of its
    label with the highest inner products, besides itself.  Its negatives have another
    label and a score from ``low`` to ``high`` % of the positive's.  Ties go to smaller
    ids.  The result is exact; repeated candidates are ranked one by one, repeated anchors once.
    """
    vectors, anchors = (df.selectExpr("CAST(id AS LONG) AS id", "CAST(label AS INT) AS label", "v").dropna() for df in (vectors, anchors))
    blocks = CurveBlocks(vectors, block)
    parts = -(-anchors.count() // group) or 1
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(0), F.lit(blocks.width or 0) - F.size("v"))))
    anchors = stored(anchors.dropDuplicates(["id"]).withColumn("v", padded)
                     .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")), "anchors")
    reach = blocks.reachable(anchors)

    def same_label(anchor, ids, labels, scores):
        fit = (labels == anchor.label) & (ids != anchor.id)
        return [(anchor.id, ids[i], scores[i]) for i in best(ids, scores, fit, positives)]

    found = "anchor_id long, positive_id long, positive_score long"
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = reach.groupBy("id", "part").agg(F.max_by("block", "most").alias("block"))
    near = stored(blocks.search(anchors, first, same_label, found), "near-positives")
    enough = (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == positives)
              .select(F.col("anchor_id").alias("id"), F.col("positive_score").alias("bar")))
    rest = (reach.join(first.select("id", F.col("block").alias("done")), "id").where("block != done")
            .join(enough, "id", "left").where("bar IS NULL OR most >= bar"))
    pairs = stored(near.union(blocks.search(anchors, rest, same_label, found)).withColumn("rank", F.row_number().over(order))
                   .where(F.col("rank") <= positives).drop("rank"), "positives")

    windows = pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    windowed = anchors.join(windows, "id")

    def other_label(anchor, ids, labels, scores):
        other = labels != anchor.label
        return [(anchor.id, positive, ids[i], score, scores[i])
                for positive, score in zip(anchor.positive_ids, anchor.positive_scores, strict=True)
                for i in best(ids, scores, other & (100 * scores >= low * score) & (100 * scores <= high * score), negatives)]

    within = F.exists("positive_scores", lambda s: (100 * F.col("most") >= low * s) & (100 * F.col("least") <= high * s))
    reads = reach.join(windows, "id").where(within).select("id", "part", "block")
    result = blocks.search(windowed, reads, other_label,
                           "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding among all embeddings.

    Every seventh row gets the next label first, so that labels and clusters disagree.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = stored(whole_numbers(read_table(spark, source_dir, "embeddings"), scale=256)
                     .select(F.col("vec_id").alias("id"), label.alias("label"), F.col("vector").alias("v")).dropna(), "labelled-vectors")
    return hard_negatives(vectors, vectors.where("id % 100 = 0"))
