"""Profiling jobs over the twelve raw extracts, and the load-failure diagnostics.

These describe data as landed (repeats included): shapes, column types and
NULL shares, identifier uniqueness, numeric summaries, and duplicate
breakdowns that tell a loader whether to drop repeats, clean conflicts or
change a key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.timestamps import parse_timestamp
from vitrine.operators import aggregates as agg
from vitrine.operators import profiling as prof
from vitrine.operators import reports
from vitrine.operators.validation import domain_audit
from vitrine.operators.cleaning import ORDER_STATUSES
from vitrine.plans import dimensions, geography
from vitrine.sources.csv_extracts import import_extracts
from vitrine.sources.raw import RAW_TABLES, read_raw

PRODUCT_MEASURES = ("product_name_lenght", "product_description_lenght", "product_photos_qty",
                    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")

# DuckDB statements over the raw views.
DATASET_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::BIGINT AS columns FROM {t}" for t in RAW_TABLES) + \
    " UNION ALL SELECT 'TOTAL', sum(rows)::BIGINT, sum(columns)::BIGINT FROM (" + " UNION ALL ".join(
        f"SELECT count(*) AS rows, (SELECT count(*) FROM (DESCRIBE {t})) AS columns FROM {t}"
        for t in RAW_TABLES) + ")"

PRODUCT_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS missing,
       avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       max({c}) AS max FROM catalog_products""" for c in PRODUCT_MEASURES)

NULL_CATEGORY_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS cohort_rows, count({c}) AS non_null,
       CASE WHEN count(*) > 0 THEN 100.0 * count({c}) / count(*) END AS completeness_pct
       FROM catalog_products WHERE product_category_name IS NULL"""
    for c in ("product_id",) + PRODUCT_MEASURES)

REVIEW_DUPLICATE_BREAKDOWN_SQL = """
WITH a AS (SELECT count(*) AS rows, count(DISTINCT review_id) AS keys,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows
           FROM order_reviews),
b AS (SELECT rows, rows - distinct_rows AS full_duplicates, rows - keys AS key_duplicates,
             (rows - keys) - (rows - distinct_rows) AS conflicts FROM a)
SELECT rows, full_duplicates, key_duplicates, conflicts,
       full_duplicates * 100.0 / rows AS full_pct, key_duplicates * 100.0 / rows AS key_pct,
       conflicts * 100.0 / rows AS conflict_pct,
       CASE WHEN full_duplicates > 10 * conflicts THEN 'drop_duplicates'
            WHEN conflicts < 1000 THEN 'clean_conflicts' ELSE 'change_key' END AS advice
FROM b
"""

REVIEW_KEY_CONFLICTS_SQL = """
WITH g AS (SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
                  review_creation_date, review_answer_timestamp, count(*) AS n
           FROM order_reviews GROUP BY ALL),
k AS (SELECT review_id FROM order_reviews GROUP BY review_id HAVING count(*) > 1)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM g WHERE n = 1 AND review_id IN (SELECT review_id FROM k)
"""


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in RAW_TABLES}


def dataset_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of every raw table, with a grand total."""
    return prof.dataset_inventory(raw_tables(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every raw table: type, NULL count and share, example values.

    The tables' passes are submitted together, so small tables don't wait for large ones.
    """
    tables = raw_tables(spark, source_dir)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return reports.stack(list(pool.map(prof.column_profile, tables, tables.values())))


def csv_extract_profile(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Per column of every raw CSV extract: type, rows, non-NULL and distinct values as read.

    The files are parsed once; every column is then counted from the Parquet copy.
    """
    folder = import_extracts(spark, csv_dir)
    return reports.stack([prof.value_profile(n, df) for n, df in raw_tables(spark, folder).items()])


def column_role_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date-like and identifier-like columns by name, with identifier uniqueness."""
    return reports.stack([prof.column_role_profile(n, df)
                          for n, df in raw_tables(spark, source_dir).items()])


def product_numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptive statistics of every numeric product measure."""
    return prof.numeric_summary(read_raw(spark, source_dir, "catalog_products"),
                                list(PRODUCT_MEASURES))


def null_category_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """For products with no category, how complete every other column is."""
    return prof.null_cohort_completeness(read_raw(spark, source_dir, "catalog_products"),
                                         "product_category_name")


def review_duplicate_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated review ids split into full duplicates and key conflicts, with advice."""
    return prof.duplicate_breakdown(read_raw(spark, source_dir, "order_reviews"), "review_id")


def review_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows whose id repeats but which have no identical twin."""
    return prof.key_conflict_rows(read_raw(spark, source_dir, "order_reviews"), "review_id")


def data_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every raw table in long form (section, item, metric, value).

    Sections: inventory (rows, columns), nulls (NULL share per column), ids
    (distinct values and uniqueness of identifier columns), time_span of the
    order extract, and duplicates (full duplicates, key duplicates and
    conflicts per table with a natural key).
    """
    tables = raw_tables(spark, source_dir)
    nulls = reports.stack([prof.null_profile(n, df) for n, df in tables.items()])
    inventory = (nulls.groupBy("table_name")
                 .agg(F.first("rows").alias("rows"), F.count(F.lit(1)).alias("columns")))
    roles = column_role_profile(spark, source_dir).where(F.col("is_id") == 1)
    span = agg.time_span(tables["shop_orders"].select(
        parse_timestamp("order_purchase_timestamp").alias("ts")), "ts")
    keys = {"shop_orders": "order_id", "order_reviews": "review_id", "shoppers": "customer_id",
            "merchants": "seller_id", "catalog_products": "product_id"}
    dups = [reports.as_report(prof.duplicate_breakdown(tables[t], k), "duplicates", F.lit(t),
                              ["rows", "full_duplicates", "key_duplicates", "conflicts"])
            for t, k in keys.items()]
    item = F.concat_ws(".", "table_name", "column_name")
    return reports.stack([
        reports.as_report(inventory, "inventory", "table_name", ["rows", "columns"]),
        reports.as_report(nulls, "nulls", item, ["null_count", "null_pct"]),
        reports.as_report(roles, "ids", item, ["distinct_values", "unique_pct"]),
        reports.as_report(span, "time_span", F.lit("shop_orders"), ["rows", "span_days", "span_years"]),
        *dups,
    ])


def debug_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why loads fail, in long form (section, item, metric, value).

    Sections: missing_category_keys (categories products use that the lookup
    lacks, and NULL categories), null_category_completeness, category_sales
    (sales of NULL and unlisted categories), order_statuses (raw status texts
    outside the allowed list), and duplicates (review and geolocation
    breakdowns).
    """
    orders = read_raw(spark, source_dir, "shop_orders")
    statuses = domain_audit(orders, "order_status", ORDER_STATUSES).where(F.col("allowed") == 0)
    geo = read_raw(spark, source_dir, "zip_geo")
    geo_key = "geolocation_zip_code_prefix"
    return reports.stack([
        reports.as_report(dimensions.missing_category_keys(spark, source_dir), "missing_category_keys",
                          F.coalesce(F.col("product_category_name"), F.lit("<NULL>")), ["products"]),
        reports.as_report(null_category_completeness(spark, source_dir), "null_category_completeness",
                          "column_name", ["cohort_rows", "non_null", "completeness_pct"]),
        reports.as_report(dimensions.unknown_category_sales(spark, source_dir), "category_sales",
                          "cohort", ["products", "item_rows", "products_sold", "revenue", "mean_price"]),
        reports.as_report(statuses, "order_statuses",
                          F.coalesce(F.col("order_status"), F.lit("<NULL>")), ["rows"]),
        reports.as_report(review_duplicate_breakdown(spark, source_dir), "duplicates",
                          F.lit("order_reviews"), ["rows", "full_duplicates", "key_duplicates", "conflicts"]),
        reports.as_report(prof.duplicate_breakdown(geo, geo_key), "duplicates", F.lit("zip_geo"),
                          ["rows", "full_duplicates", "key_duplicates", "conflicts"]),
        reports.as_report(geography.duplicate_class_totals(spark, source_dir), "geolocation_classes",
                          "dup_class", ["zips", "surplus_rows", "pct_of_surplus", "safe_to_remove"]),
    ])
