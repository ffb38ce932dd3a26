"""Warehouse checks: each returns rows of (check_name, observed, status).

Checks over one table are fused into a single aggregation where possible, so
validating a table is one scan however many columns are checked.  Reference
checks use anti joins against the distinct parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import orphan_count

CHECK_COLUMNS = ("check_name", "observed", "status")

_OPS = {
    "=": lambda c, t: c == t,
    ">=": lambda c, t: c >= t,
    ">": lambda c, t: c > t,
    "<": lambda c, t: c < t,
}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def pass_when(cond: Column, fail: str = "FAIL") -> Column:
    return F.when(cond, "PASS").otherwise(fail)


def domain_audit(df: DataFrame, col: str, allowed: tuple[str, ...]) -> DataFrame:
    """Rows per stored value (exact text, NULL its own row) and whether it is allowed."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("allowed", F.coalesce(F.col(col).isin(*allowed), F.lit(False)).cast("int")))


def check_row_counts(tables: dict[str, DataFrame],
                     rules: tuple[tuple[str, str, int], ...]) -> DataFrame:
    """Row count of each relation against ``(name, op, threshold)``; PASS or FAIL."""
    frames = []
    for name, op, threshold in rules:
        cnt = tables[name].agg(F.count(F.lit(1)).alias("observed"))
        frames.append(cnt.select(F.lit(name).alias("check_name"), "observed",
                                 pass_when(_OPS[op](F.col("observed"), threshold)).alias("status")))
    return union_all(frames)


def check_references(relations: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Orphan counts for ``(child, child_df, fk, parent, parent_df, pk)``; PASS at 0."""
    frames = []
    for child, cdf, fk, parent, pdf, pk in relations:
        name = f"{child}.{fk}->{parent}.{pk}"
        frames.append(orphan_count(cdf, fk, pdf, pk).select(
            F.lit(name).alias("check_name"), "observed", pass_when(F.col("observed") == 0).alias("status")))
    return union_all(frames)


def check_not_null(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """NULL counts per ``(table, df, column)``; one fused scan per table."""
    by_table: dict[str, tuple[DataFrame, list[str]]] = {}
    order = []
    for table, df, col in columns:
        by_table.setdefault(table, (df, []))[1].append(col)
        order.append(f"{table}.{col}")
    frames = []
    for table, (df, cols) in by_table.items():
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{table}.{c}") for c in cols])
        frames.append(wide.unpivot([], [f"`{table}.{c}`" for c in cols], "check_name", "observed"))
    out = union_all(frames)
    return out.select("check_name", "observed", pass_when(F.col("observed") == 0).alias("status"))


def check_value_range(name: str, df: DataFrame, col: str, lo: float, hi: float,
                      tolerance: int = 0, over_tolerance: str = "FAIL") -> DataFrame:
    """Non-NULL values outside [lo, hi]; PASS while the count is at most ``tolerance``
    (strictly below it when a tolerance is given)."""
    v = F.col(col)
    cnt = df.agg(F.count_if(v.isNotNull() & ((v < lo) | (v > hi))).alias("observed"))
    ok = F.col("observed") == 0 if tolerance == 0 else F.col("observed") < tolerance
    return cnt.select(F.lit(name).alias("check_name"), "observed",
                      pass_when(ok, over_tolerance).alias("status"))


def check_unique_keys(keys: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """rows - distinct non-NULL keys (NULL keys count as repeats); PASS at 0."""
    frames = []
    for table, df, col in keys:
        cnt = df.agg((F.count(F.lit(1)) - F.count_distinct(col)).alias("observed"))
        frames.append(cnt.select(F.lit(f"{table}.{col}").alias("check_name"), "observed",
                                 pass_when(F.col("observed") == 0).alias("status")))
    return union_all(frames)


def check_date_range(df: DataFrame, col: str, lo: str, hi: str) -> DataFrame:
    """Earliest and latest value; PASS when both lie in [lo, hi), else REVIEW."""
    agg = df.agg(F.min(col).alias("earliest"), F.max(col).alias("latest"))
    lo_ts, hi_ts = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
    ok = (F.col("earliest") >= lo_ts) & (F.col("latest") < hi_ts)
    return agg.select("earliest", "latest",
                      F.when(F.coalesce(ok, F.lit(False)), "PASS").otherwise("REVIEW").alias("status"))
