"""Profiling and duplicate diagnostics over raw tables.

Each profile of a table is one wide aggregation (every column's counters in a
single pass) that is then unpivoted into one row per column.  Example values
take a second pass that takes the first pass's bounds as literals.  Exact
quantiles and distinct values come from counts per value, spread over many tasks.  Identical
rows are found by their fingerprints, so wide rows aren't shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.text import fold_text

EXAMPLE_CHARS = 50


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def dataset_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns per table plus a TOTAL row (a rollup over the per-table counts)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows",
                     F.lit(len(df.columns)).cast("bigint").alias("columns"))
             for name, df in tables.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    rolled = stacked.rollup("table_name").agg(F.sum("rows").cast("bigint").alias("rows"),
                                               F.sum("columns").cast("bigint").alias("columns"))
    return rolled.select(F.coalesce("table_name", F.lit("TOTAL")).alias("table_name"),
                         "rows", "columns")


PROFILE_SCHEMA = ("table_name STRING, column_name STRING, data_type STRING, null_count BIGINT, "
                  "null_pct DOUBLE, examples ARRAY<STRING>")


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: type, NULL count and share, and up to three distinct example values.

    Examples are the smallest and largest rendered values plus the smallest
    one strictly between them, each cut to 50 characters.  Two aggregations
    over the table (no grouping, so no sort and one partial row per task): the
    first yields counts and bounds as one row per table, whose bounds the
    second takes as literals.  The result is one row per column, so it is
    assembled from those two aggregated rows.
    """
    cols = df.columns
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in enumerate(cols)])
    first = text.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"c{i}").isNull()).alias(f"n{i}") for i in range(len(cols))],
        *[F.min(f"c{i}").alias(f"lo{i}") for i in range(len(cols))],
        *[F.max(f"c{i}").alias(f"hi{i}") for i in range(len(cols))]).first()
    between = [F.min(F.when((F.col(f"c{i}") > F.lit(first[f"lo{i}"]))
                            & (F.col(f"c{i}") < F.lit(first[f"hi{i}"])), F.col(f"c{i}"))).alias(f"mid{i}")
               for i in range(len(cols)) if first[f"lo{i}"] is not None]
    mids = text.agg(*between).first().asDict() if between else {}
    types = {f.name: type_name(f.dataType) for f in df.schema.fields}
    rows = []
    for i, c in enumerate(cols):
        seen = []
        for v in (first[f"lo{i}"], mids.get(f"mid{i}"), first[f"hi{i}"]):
            if v is not None and v not in seen:
                seen.append(v)
        n = first[f"n{i}"]
        pct = 100.0 * n / first["_rows"] if first["_rows"] else 0.0
        rows.append((name, c, types[c], n, pct, [v[:EXAMPLE_CHARS] for v in seen]))
    return df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows of the table and NULL count and share per column, in one aggregation."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                     F.col(f"n{i}").alias("null_count"),
                     F.when(F.col("_rows") > 0, 100.0 * F.col(f"n{i}") / F.col("_rows"))
                     .otherwise(F.lit(0.0)).alias("null_pct"))
            for i, c in enumerate(cols)]
    return wide.select(F.lit(name).alias("table_name"), F.explode(F.array(*rows)).alias("r")) \
        .select("table_name", "r.*")


def is_date_name(name: str) -> bool:
    low = name.lower()
    return "date" in low or "time" in low


def is_id_name(name: str) -> bool:
    return "id" in name.lower()


def counted_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: ``rows`` of the table, ``non_null`` and ``distinct_values``.

    Each column's values are counted by themselves, so a column is read once, no row is
    copied, and a value that fills a large share of all rows is counted before the
    shuffle.  Columns of an empty table have zeros.
    """
    none = df.sparkSession.createDataFrame([(c, False, 0) for c in columns], "column_name STRING, known BOOLEAN, n BIGINT")
    counts = [df.groupBy(F.col(f"`{c}`").alias("v")).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(c).alias("column_name"), F.col("v").isNotNull().alias("known"), "n") for c in columns]
    return reduce(DataFrame.union, counts, none).groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("non_null"),
        F.count_if("known").alias("distinct_values"))


def column_role_profile(name: str, df: DataFrame) -> DataFrame:
    """Date-like and identifier-like columns by name; uniqueness of identifier columns."""
    roles = df.sparkSession.createDataFrame(
        [(name, c, int(is_date_name(c)), int(is_id_name(c))) for c in df.columns],
        "table_name STRING, column_name STRING, is_date INT, is_id INT")
    pct = F.when(F.col("non_null") > 0, 100.0 * F.col("distinct_values") / F.col("non_null")).when(F.col("non_null") == 0, 0.0)
    return (roles.join(counted_values(df, [c for c in df.columns if is_id_name(c)]), "column_name", "left")
            .select("table_name", "column_name", "is_date", "is_id", "distinct_values", pct.alias("unique_pct")))


def value_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: type, rows of the table, non-NULL values and distinct values."""
    types = df.sparkSession.createDataFrame(
        [(name, f.name, type_name(f.dataType)) for f in df.schema.fields], "table_name STRING, column_name STRING, data_type STRING")
    return types.join(counted_values(df, df.columns), "column_name").select(
        "table_name", "column_name", "data_type", F.col("rows").alias("row_count"), "non_null", "distinct_values")


def exact_quantiles(values: DataFrame, probabilities: tuple[float, ...], parts: int = 100) -> DataFrame:
    """Interpolated quantiles ``q`` of ``v`` for each ``column_name``.

    Distinct values are counted, then dealt by approximate percentiles into ``parts``
    ranges of about equal size.  Only ranges that hold a wanted position are sorted,
    so no task sees more than a small share of the values.  The edges only decide
    the split; the result is exact.
    """
    known = values.where(F.col("v").isNotNull())
    edges = known.groupBy("column_name").agg(
        F.percentile_approx("v", [i / parts for i in range(1, parts)], 10 * parts).alias("edges"))
    counted = (known.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
               .join(F.broadcast(edges), "column_name")  # one row per column
               .select("column_name", "v", "n", F.size(F.filter("edges", lambda e: e < F.col("v"))).alias("part")))
    column = Window.partitionBy("column_name")
    ranges = (counted.groupBy("column_name", "part").agg(F.sum("n").alias("size"))
              .withColumn("total", F.sum("size").over(column))
              .withColumn("before", F.sum("size").over(column.orderBy("part")) - F.col("size")))
    places = [F.lit(p) * (F.col("total") - 1) for p in probabilities]
    wanted = [(F.floor(p), F.ceil(p)) for p in places]
    needed = [(k >= F.col("before")) & (k < F.col("before") + F.col("size")) for pair in wanted for k in pair]
    ranges = ranges.where(F.exists(F.array(*needed), lambda x: x)).drop("size")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("column_name", "part").orderBy("v"))
    near = (counted.join(F.broadcast(ranges), ["column_name", "part"])  # at most two ranges per quantile
            .withColumn("upto", upto))

    def at(k: Column) -> Column:
        return F.max(F.when((k < F.col("upto")) & (k >= F.col("upto") - F.col("n")), F.col("v")))

    picked = near.groupBy("column_name", "total").agg(
        *[at(k).alias(f"v{i}{side}") for i, pair in enumerate(wanted) for side, k in zip("ab", pair, strict=True)])
    return picked.select("column_name", F.array(*[
        F.col(f"v{i}a") + (F.col(f"v{i}b") - F.col(f"v{i}a")) * (p - F.floor(p)) for i, p in enumerate(places)]).alias("q"))


def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, missing, mean, std, min, exact interpolated quartiles and max per numeric column."""
    numeric = columns or [f.name for f in df.schema.fields
                          if isinstance(f.dataType, T.NumericType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(numeric):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                     (F.col("_rows") - F.col(f"n{i}")).alias("missing"),
                     F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                     F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
            for i, c in enumerate(numeric)]
    moments = df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric])).alias("r")).select("r.*")
    return moments.join(exact_quantiles(values, (0.25, 0.5, 0.75)), "column_name", "left").select(
        "column_name", "count", "missing", "mean", "std", "min",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))], "max")


def null_cohort_completeness(df: DataFrame, cohort_col: str) -> DataFrame:
    """For rows where ``cohort_col`` is NULL: non-NULL count and share of every other column."""
    others = [c for c in df.columns if c != cohort_col]
    cohort = df.where(F.col(cohort_col).isNull())
    wide = cohort.agg(F.count(F.lit(1)).alias("cohort_rows"),
                      *[F.count(F.col(c)).alias(f"nn{i}") for i, c in enumerate(others)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("cohort_rows"),
                     F.col(f"nn{i}").alias("non_null"),
                     F.when(F.col("cohort_rows") > 0,
                            100.0 * F.col(f"nn{i}") / F.col("cohort_rows")).alias("completeness_pct"))
            for i, c in enumerate(others)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_classes(geo: DataFrame, key: str = "geolocation_zip_code_prefix",
                      city: str = "geolocation_city", state: str = "geolocation_state") -> DataFrame:
    """Each key with more than one row, classed as identical, city_variations or
    different_locations, with its sorted distinct cities and states.

    Rows are first reduced to distinct (key, city, state) with counts, so a
    key holding a large share of rows becomes a handful of rows before the
    per-key grouping.
    """
    combos = (geo.groupBy(F.col(key).alias("zip_code_prefix"), F.col(city).alias("city"),
                          F.col(state).alias("state"))
              .agg(F.count(F.lit(1)).alias("n")))
    per = combos.groupBy("zip_code_prefix").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sort_array(F.collect_set("city")).alias("cities"),
        F.sort_array(F.collect_set("state")).alias("states"),
        F.count_distinct(fold_text("city")).alias("_folded"))
    cls = (F.when((F.size("cities") == 1) & (F.size("states") == 1), "identical")
           .when((F.size("states") == 1) & (F.col("_folded") == 1), "city_variations")
           .otherwise("different_locations"))
    return (per.where(F.col("n_rows") > 1)
            .select("zip_code_prefix", "n_rows", "cities", "states", cls.alias("dup_class")))


SAFE_CLASSES = ("identical", "city_variations")


def duplicate_class_totals(classes: DataFrame) -> DataFrame:
    """Surplus rows (n - 1) per class, their share of all surplus, and whether safe to remove."""
    per = classes.groupBy("dup_class").agg(
        F.count(F.lit(1)).alias("zips"),
        F.sum(F.col("n_rows") - 1).cast("bigint").alias("surplus_rows"))
    total = classes.agg(F.sum(F.col("n_rows") - 1)).scalar()
    return (per
            .select("dup_class", "zips", "surplus_rows",
                    F.try_divide(100.0 * F.col("surplus_rows"), total).alias("pct_of_surplus"),
                    F.col("dup_class").isin(*SAFE_CLASSES).cast("int").alias("safe_to_remove")))


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 over all columns: equal for identical rows, NULLs included."""
    zero_signed = {f.name for f in df.schema.fields if isinstance(f.dataType, T.FractionalType)}
    columns = [(F.col(f"`{c}`") + 0.0 if c in zero_signed else F.col(f"`{c}`")).alias(c) for c in df.columns]
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def duplicate_breakdown(df: DataFrame, key: str) -> DataFrame:
    """Full duplicates, key duplicates and conflicts with shares and handling advice."""
    distinct = df.groupBy(F.col(key).alias("key"), row_fingerprint(df).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct.groupBy("key").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
    both = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("key").alias("_keys"),
                       F.coalesce(F.sum("variants"), F.lit(0)).alias("_distinct"))
    full = F.col("rows") - F.col("_distinct")
    keyd = F.col("rows") - F.col("_keys")
    out = both.select("rows", full.alias("full_duplicates"), keyd.alias("key_duplicates"),
                      (keyd - full).alias("conflicts"))

    def pct(c: str) -> Column:
        return F.when(F.col("rows") > 0, F.col(c) * 100.0 / F.col("rows"))

    advice = (F.when(F.col("full_duplicates") > 10 * F.col("conflicts"), "drop_duplicates")
              .when(F.col("conflicts") < 1000, "clean_conflicts").otherwise("change_key"))
    return out.select("rows", "full_duplicates", "key_duplicates", "conflicts",
                      pct("full_duplicates").alias("full_pct"), pct("key_duplicates").alias("key_pct"),
                      pct("conflicts").alias("conflict_pct"), advice.alias("advice"))


def key_conflict_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key repeats and that have no identical twin.

    Both conditions are decided on keys and fingerprints; the rows themselves are
    only matched with the fingerprints found.
    """
    marked = df.withColumn("_row", row_fingerprint(df))
    distinct = marked.groupBy(F.col(key).alias("_key"), "_row").agg(F.count(F.lit(1)).alias("_n"))
    repeated = distinct.groupBy("_key").agg(F.sum("_n").alias("_k")).where("_k > 1").select("_key")
    found = distinct.where("_n = 1").join(repeated, "_key", "left_semi").select("_row")
    return marked.join(found, "_row", "left_semi").select(*df.columns)
