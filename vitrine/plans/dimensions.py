"""Dimension jobs: states, product categories, products, reviews, geolocation,
and the category reports built on them.

Dimension builders write their table and report their counts (replaced
NULLs, dropped repeats) through ``observe`` during that write, so no extra
pass over the data is spent on reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.timestamps import parse_timestamp
from vitrine.operators import aggregates as agg
from vitrine.operators import cleaning, joins, sets
from vitrine.sources.raw import read_raw, read_raw_ordered
from vitrine.sources.store import TableStore

REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_comment_title",
                  "review_comment_message", "review_creation_date", "review_answer_timestamp")

PRODUCT_COLUMNS = ("product_id", "product_category_name", "product_name_lenght",
                   "product_description_lenght", "product_photos_qty", "product_weight_g",
                   "product_length_cm", "product_height_cm", "product_width_cm")

# DuckDB statements over the raw views.
STATE_DIMENSION_SQL = """
SELECT *, CASE WHEN area_km2 <> 0 THEN population_2017 / area_km2 END AS population_density,
       CASE WHEN gdp_per_capita_2017 IS NULL THEN NULL WHEN gdp_per_capita_2017 >= 50 THEN 'High'
            WHEN gdp_per_capita_2017 >= 30 THEN 'Upper-Middle' WHEN gdp_per_capita_2017 >= 20 THEN 'Middle'
            ELSE 'Lower-Middle' END AS economic_tier,
       (state_code IN ('SP', 'RJ', 'MG', 'RS', 'PR', 'SC', 'DF'))::INT AS is_major_metro
FROM state_facts
"""

CATEGORY_DIMENSION_SQL = """
WITH base AS (
  SELECT * FROM category_names
  UNION ALL
  SELECT DISTINCT p.product_category_name, p.product_category_name FROM catalog_products p
  WHERE p.product_category_name IS NOT NULL
    AND p.product_category_name NOT IN (SELECT product_category_name FROM category_names))
SELECT * FROM base
UNION ALL SELECT 'unknown', 'unknown' WHERE 'unknown' NOT IN (SELECT product_category_name FROM base)
"""

PRODUCT_DIMENSION_SQL = """
SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
       product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm
FROM catalog_products
"""

GEOLOCATION_DIMENSION_SQL = "SELECT DISTINCT * FROM zip_geo"

PRODUCT_CATEGORY_SHARE_SQL = f"""
WITH p AS ({PRODUCT_DIMENSION_SQL})
SELECT product_category_name, count(*) AS products,
       round(100.0 * count(*) / (SELECT count(*) FROM p), 2)::DOUBLE AS pct
FROM p GROUP BY 1
"""

TOP_PRODUCT_CATEGORIES_SQL = f"""
WITH p AS ({PRODUCT_DIMENSION_SQL}),
c AS (SELECT product_category_name, count(*) AS products FROM p GROUP BY 1)
SELECT row_number() OVER (ORDER BY products DESC, product_category_name)::INT AS rank,
       product_category_name, products
FROM c ORDER BY products DESC, product_category_name LIMIT 10
"""

MISSING_CATEGORY_KEYS_SQL = """
SELECT product_category_name, count(*) AS products FROM catalog_products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_names)
GROUP BY 1
UNION ALL SELECT NULL, count(*) FROM catalog_products WHERE product_category_name IS NULL
"""

UNKNOWN_CATEGORY_SALES_SQL = """
WITH cohorts AS (
  SELECT product_id, CASE WHEN product_category_name IS NULL THEN 'null_category' ELSE 'unlisted_category' END AS cohort
  FROM catalog_products
  WHERE product_category_name IS NULL
     OR product_category_name NOT IN (SELECT product_category_name FROM category_names)),
l AS (SELECT DISTINCT * FROM order_lines),
names AS (SELECT * FROM (VALUES ('null_category'), ('unlisted_category')) t(cohort)),
s AS (SELECT c.cohort, count(DISTINCT c.product_id) AS products, count(l.product_id) AS item_rows,
             count(DISTINCT l.product_id) AS products_sold, coalesce(sum(l.price), 0) AS revenue,
             avg(l.price) AS mean_price
      FROM cohorts c LEFT JOIN l ON l.product_id = c.product_id GROUP BY c.cohort)
SELECT n.cohort, coalesce(s.products, 0) AS products, coalesce(s.item_rows, 0) AS item_rows,
       coalesce(s.products_sold, 0) AS products_sold, coalesce(s.revenue, 0)::DOUBLE AS revenue, s.mean_price
FROM names n LEFT JOIN s ON s.cohort = n.cohort
"""


def state_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.enrich_states(read_raw(spark, source_dir, "state_facts"))


def state_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes dim_states: state attributes with density, tier and metro flag."""
    table, _ = TableStore.for_source(spark, source_dir).publish(
        "dim_states", state_frame(spark, source_dir))
    return table


def category_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.patch_categories(read_raw(spark, source_dir, "category_names"),
                                     read_raw(spark, source_dir, "catalog_products"))


def category_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes dim_product_categories: the lookup plus used-but-missing and 'unknown'."""
    table, _ = TableStore.for_source(spark, source_dir).publish(
        "dim_product_categories", category_frame(spark, source_dir))
    return table


def product_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.fill_unknown(read_raw(spark, source_dir, "catalog_products"),
                                 "product_category_name")


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes dim_products with NULL categories as 'unknown'; logs the replacements."""
    store = TableStore.for_source(spark, source_dir)
    obs = Observation()
    raw = read_raw(spark, source_dir, "catalog_products").observe(
        obs, F.count_if(F.col("product_category_name").isNull()).alias("replaced_null_categories"))
    store.write("dim_products", cleaning.fill_unknown(raw, "product_category_name"))
    found = obs.get
    store.log("product_dimension", found)
    return store.read("dim_products").select(*PRODUCT_COLUMNS)


def review_frame(ordered_reviews: DataFrame, with_place: bool = False) -> DataFrame:
    """First row of each review id in stored order, with parsed review dates.

    ``with_place`` adds ``landed``, the file and row where it was stored.
    """
    placed = ordered_reviews.withColumn("landed", F.struct("_file", "_row")) if with_place else ordered_reviews
    first = cleaning.first_row_per_key(placed, "review_id", ["_file", "_row"])
    return first.select(
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
        *(["landed"] if with_place else []))


def review_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes dim_reviews (first row per review id); logs how many repeats were dropped."""
    store = TableStore.for_source(spark, source_dir)
    obs = Observation()
    src = read_raw_ordered(spark, source_dir, "order_reviews").observe(
        obs, F.count(F.lit(1)).alias("input_rows"))
    found = store.write("dim_reviews", review_frame(src),
                        metrics={"output_rows": F.count(F.lit(1))})
    got = obs.get
    store.log("review_dimension",
              {"dropped_repeated_reviews": got["input_rows"] - found["output_rows"]})
    return store.read("dim_reviews").select(*REVIEW_COLUMNS)


def geolocation_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes dim_geolocation with exact repeats removed; logs how many were removed."""
    store = TableStore.for_source(spark, source_dir)
    obs = Observation()
    src = read_raw(spark, source_dir, "zip_geo").observe(obs, F.count(F.lit(1)).alias("input_rows"))
    found = store.write("dim_geolocation", src.distinct(), metrics={"output_rows": F.count(F.lit(1))})
    store.log("geolocation_dimension",
              {"removed_repeats": obs.get["input_rows"] - found["output_rows"]})
    return store.read("dim_geolocation")


def product_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products and share of all products per category, 'unknown' included."""
    return agg.value_share(product_frame(spark, source_dir), "product_category_name", "products")


def top_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten categories with the most products."""
    return agg.top_values(product_frame(spark, source_dir), "product_category_name", "products",
                          k=10, dropna=False)


def missing_category_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories in use that the lookup lacks, plus the count of NULL-category products."""
    return sets.missing_lookup_keys(read_raw(spark, source_dir, "catalog_products"),
                               read_raw(spark, source_dir, "category_names"),
                               "product_category_name", "products")


def unknown_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of products with no category or with a category the lookup lacks."""
    products = read_raw(spark, source_dir, "catalog_products")
    names = read_raw(spark, source_dir, "category_names").select("product_category_name")
    key = "product_category_name"
    listed = names.select(F.col(key).alias("_listed")).distinct().withColumn("_hit", F.lit(True))
    cohorts = (products.join(listed, products[key] == listed["_listed"], "left")
               .where(F.col(key).isNull() | F.col("_hit").isNull())
               .select("product_id", F.when(F.col(key).isNull(), "null_category")
                       .otherwise("unlisted_category").alias("cohort")))
    lines = read_raw(spark, source_dir, "order_lines").distinct()
    sales = joins.cohort_sales(cohorts, lines)
    spark_names = spark.createDataFrame([("null_category",), ("unlisted_category",)], "cohort STRING")
    return (spark_names.join(sales, "cohort", "left")
            .select("cohort",
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                    F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
                    F.coalesce("products_sold", F.lit(0)).cast("bigint").alias("products_sold"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    "mean_price"))
