"""Shards by consistent hashing with bounded loads.

Every shard has many points on a ring of hash values.  A row belongs to the first point
at or after its key's hash, and rows for which that point's shard has no room go on
clockwise to the next point whose shard has.  So loads are as equal as the bound asks,
and one more shard moves few rows besides those that it takes.

Only the number of rows before each point is needed to plan this, so the plan is made
from one small table, whose size depends on the ring alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vitrine.llm.common import read_table, stored


def ring_points(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all shards' points in ring order, and the shard of each."""
    places = np.array([xxh3_64_intdigest(f"{s}/{p}") >> 1 for s in range(shards) for p in range(points)], np.int64)
    order = np.argsort(places, kind="stable")
    return places[order], np.repeat(np.arange(shards), points)[order]


def planned_runs(counts: dict[int, int], owners: np.ndarray, room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Where the rows before each point go: (point, first row, row after the last, shard, first slot).

    ``counts`` holds the rows before each point, ``room`` the most that each shard takes.
    Every shard first takes rows of its own points in ring order, then what reaches it
    from one point before, from two, and so on.
    """
    used, runs = [0] * len(room), []
    waiting = {p: 0 for p, n in sorted(counts.items()) if n}  # rows of a point that have found their place
    step = 0
    while waiting:
        for point in list(waiting):
            shard, begin = int(owners[(point + step) % len(owners)]), waiting[point]
            taken = min(counts[point] - begin, room[shard] - used[shard])
            if taken > 0:
                runs.append((point, begin, begin + taken, shard, used[shard]))
                used[shard] += taken
                waiting[point] += taken
                if waiting[point] == counts[point]:
                    del waiting[point]
        step += 1
    return runs


def place_on_ring(df: DataFrame, key: str, shards: int, points: int = 128, slack: float = 0.0) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard, without gaps from 0.

    A shard holds at most ``1 + slack`` times its equal share, rounded up; without slack,
    shards differ by one row at most.  Rows of one point count in the order in which the
    table is stored.  NULL keys are dealt like different keys; rows with equal keys stay together
    unless their shard is full.  Existing columns of these names are replaced.
    """
    places, owners = ring_points(shards, points)

    @F.pandas_udf("int")
    def next_point(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, place.to_numpy()) % len(places), dtype="int32")

    place = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id())))
    rows = stored(df.drop("shard", "slot").withColumn("__row", F.monotonically_increasing_id())
                  .withColumn("__point", next_point(F.shiftrightunsigned(place, 1))), "ring-rows")
    part = F.shiftright("__row", 33)  # rows of one task are numbered together
    parts = rows.groupBy("__point", part.alias("__part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("__point").orderBy("__part")) - F.col("n")
    parts = parts.select("__point", "__part", before.alias("__before"))
    counts = {r["__point"]: r["count"] for r in rows.groupBy("__point").count().collect()}  # one row for each point
    total = sum(counts.values())
    if slack:
        room = [int(np.ceil(total / shards * (1 + slack)))] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    runs = df.sparkSession.createDataFrame(planned_runs(counts, owners, room), "__point int, __begin long, __end long, shard int, __first long")
    local = F.row_number().over(Window.partitionBy("__point", "__part").orderBy("__row")) - 1
    ranked = rows.withColumn("__part", part).withColumn("__local", local).join(parts, ["__point", "__part"])
    rank: Column = F.col("__before") + F.col("__local")
    return (ranked.withColumn("__rank", rank).join(F.broadcast(runs), "__point")  # a few rows for each point
            .where("__rank >= __begin AND __rank < __end")
            .select(*[F.col(f"`{c}`") for c in rows.columns if not c.startswith("__")], "shard",
                    (F.col("__first") + F.col("__rank") - F.col("__begin")).alias("slot")))


def sharded_documents(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document; the shards' numbers of rows differ by one at most.

    Only ids, sizes and checksums are moved, not texts.  ``size`` is the text's length in
    bytes plus 1; a missing text is empty.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    return place_on_ring(docs, "doc_id", shards).withColumn("grown_shard", F.lit(None).cast("int"))
