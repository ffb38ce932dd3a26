"""Places of values among all rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def band_edges(df: DataFrame, column: str, bands: int, parts: int = 32) -> list:
    """Values at which rows pass from one of ``bands`` equal bands into the next.

    A value's band is the number of edges up to it: the share of rows with a smaller
    value, times ``bands``, rounded down.  Equal values share a band, so bands may be
    empty.  Distinct values are counted, dealt into ``parts`` ranges by approximate
    percentiles, and ordered within these; the result is exact.  NULLs take no part.
    """
    known = df.where(F.col(column).isNotNull())
    cuts = known.agg(F.percentile_approx(column, [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or []
    part = sum(((F.col(column) > F.lit(c)).cast("int") for c in sorted(set(cuts))), F.lit(0))
    counted = known.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"), F.first(part).alias("part"))
    sizes = counted.groupBy("part").agg(F.sum("n").alias("size"))
    before = {r.part: r for r in sizes.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("total")).collect()}  # one row for each range
    if not before:
        return []
    total = next(iter(before.values())).total
    offset = F.element_at(F.create_map(*[F.lit(x) for p, r in before.items() for x in (p, r.before)]), F.col("part"))
    smaller = offset + F.sum("n").over(Window.partitionBy("part").orderBy("v")) - F.col("n")
    placed = counted.select("v", smaller.alias("smaller"))
    edges = placed.agg(*[F.min(F.when(F.col("smaller") * bands >= k * total, F.col("v"))).alias(f"e{k}") for k in range(1, bands)]).first()
    return [e for e in edges if e is not None]
