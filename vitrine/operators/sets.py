"""Set operators over key columns: unions, overlaps and missing lookup keys.

Each is expressed as grouped aggregation over the pooled keys (one shuffle on
the key) rather than as several separate distinct/subtract passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_union(frames: list[tuple[DataFrame, str]], name: str) -> DataFrame:
    """Sorted distinct non-NULL values pooled from several (frame, column) pairs."""
    pooled = None
    for df, col in frames:
        part = df.select(F.col(col).alias(name))
        pooled = part if pooled is None else pooled.unionByName(part)
    return pooled.where(F.col(name).isNotNull()).distinct().orderBy(name)


def key_overlap(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Sizes of the union, each one-sided difference and the intersection of two key sets."""
    tagged = (left.select(F.col(left_col).alias("k"), F.lit(1).alias("l"), F.lit(0).alias("r"))
              .unionByName(right.select(F.col(right_col).alias("k"), F.lit(0).alias("l"),
                                        F.lit(1).alias("r")))
              .where(F.col("k").isNotNull())
              .groupBy("k").agg(F.max("l").alias("l"), F.max("r").alias("r")))
    return tagged.agg(
        F.count(F.lit(1)).alias("union_zips"),
        F.count_if((F.col("l") == 1) & (F.col("r") == 0)).alias("customer_only"),
        F.count_if((F.col("l") == 0) & (F.col("r") == 1)).alias("seller_only"),
        F.count_if((F.col("l") == 1) & (F.col("r") == 1)).alias("both"))


def missing_lookup_keys(facts: DataFrame, lookup: DataFrame, key: str,
                        count_name: str) -> DataFrame:
    """Keys used by ``facts`` that ``lookup`` lacks with their row counts, plus the NULL-key count."""
    keys = lookup.select(F.col(key).alias("_k")).distinct()
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    missing = (counts.where(F.col(key).isNotNull())
               .join(keys, F.col(key) == F.col("_k"), "left_anti"))
    nulls = facts.agg(F.count_if(F.col(key).isNull()).alias(count_name)) \
        .select(F.lit(None).cast("string").alias(key), count_name)
    return missing.unionByName(nulls)
