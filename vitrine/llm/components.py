"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable id of every linked id that is not itself the smallest, as (id, component).

    Alternates two steps until nothing changes: each node links its larger, then its
    smaller neighbours to the smallest it knows.  Both are grouped minimums, so a node
    with many links is aggregated before the shuffle; the number of rounds grows with
    the logarithm of the longest chain.  NULL ids and links of an id to itself are no links.
    """
    edges = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        kept = least.where("m < u").select("u", F.col("m").alias("v"))
        large = stored(larger.union(kept).distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        smaller = large.join(least, "u").where("v > m").select("v", F.col("m"))
        new = stored(smaller.union(least).toDF("u", "v").distinct(), "links")
        if new.join(edges, ["u", "v"], "left_anti").isEmpty() and edges.join(new, ["u", "v"], "left_anti").isEmpty():
            return new.toDF("id", "component")
        edges = new
