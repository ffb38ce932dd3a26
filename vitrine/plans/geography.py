"""Zip-prefix geography: coverage, overlaps, metro ranges, busiest prefixes,
city-name folding and geolocation duplicate diagnostics.

Per-prefix work is grouped aggregation (partial aggregation absorbs the hot
prefix that holds a large share of geolocation rows); only bounded sides
(five metro ranges, 27 states, one-row totals) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import fold_text
from vitrine.operators import aggregates as agg
from vitrine.operators import joins, reports, sets
from vitrine.operators.profiling import duplicate_class_totals as class_totals
from vitrine.operators.profiling import duplicate_classes
from vitrine.sources.raw import read_raw

# DuckDB statements over the raw views.
ZIP_PREFIX_COVERAGE_SQL = """
SELECT 'customers' AS source, count(DISTINCT customer_zip_code_prefix) AS distinct_zips,
       min(customer_zip_code_prefix) AS min_zip, max(customer_zip_code_prefix) AS max_zip FROM shoppers
UNION ALL SELECT 'sellers', count(DISTINCT seller_zip_code_prefix), min(seller_zip_code_prefix),
       max(seller_zip_code_prefix) FROM merchants
UNION ALL SELECT 'geolocation', count(DISTINCT geolocation_zip_code_prefix), min(geolocation_zip_code_prefix),
       max(geolocation_zip_code_prefix) FROM zip_geo
"""

METRO_COVERAGE_SQL = """
WITH r AS (SELECT * FROM (VALUES ('metro_sp', 1000, 20000), ('metro_rj', 20000, 24000),
                                 ('metro_mg', 30000, 33000), ('metro_rs', 90000, 95000),
                                 ('metro_pr', 80000, 83000)) t(metro, lo, hi)),
z AS (SELECT customer_zip_code_prefix AS z FROM shoppers UNION SELECT seller_zip_code_prefix FROM merchants)
SELECT r.metro,
       (SELECT count(*) FROM z WHERE z.z >= r.lo AND z.z < r.hi) AS zip_count,
       (SELECT count(*) FROM shoppers s WHERE s.customer_zip_code_prefix >= r.lo
                                          AND s.customer_zip_code_prefix < r.hi) AS customer_count
FROM r
"""

ZIP_SUMMARY_SQL = """
WITH c AS (SELECT customer_zip_code_prefix AS z, customer_state AS st, count(*) AS n FROM shoppers
           WHERE customer_zip_code_prefix IS NOT NULL GROUP BY 1, 2),
s AS (SELECT seller_zip_code_prefix AS z, seller_state AS st, count(*) AS n FROM merchants
      WHERE seller_zip_code_prefix IS NOT NULL GROUP BY 1, 2),
cm AS (SELECT z, sum(n) AS cnt, arg_min(st, (-n, st)) AS st FROM c GROUP BY z),
sm AS (SELECT z, sum(n) AS cnt, arg_min(st, (-n, st)) AS st FROM s GROUP BY z)
SELECT coalesce(cm.z, sm.z)::INT AS zip_code_prefix,
       CASE WHEN coalesce(cm.cnt, 0) > 0 THEN cm.st ELSE sm.st END AS state,
       coalesce(cm.cnt, 0)::BIGINT AS customer_count, coalesce(sm.cnt, 0)::BIGINT AS seller_count,
       (coalesce(cm.cnt, 0) + coalesce(sm.cnt, 0))::BIGINT AS total_entities
FROM cm FULL JOIN sm ON cm.z = sm.z
"""

BUSIEST_ZIP_PREFIXES_SQL = f"""
WITH zs AS ({ZIP_SUMMARY_SQL})
SELECT row_number() OVER (ORDER BY total_entities DESC, zip_code_prefix)::INT AS rank, *
FROM zs ORDER BY total_entities DESC, zip_code_prefix LIMIT 15
"""

DISTINCT_ZIP_UNION_SQL = """
SELECT customer_zip_code_prefix AS zip_code_prefix FROM shoppers WHERE customer_zip_code_prefix IS NOT NULL
UNION SELECT seller_zip_code_prefix FROM merchants WHERE seller_zip_code_prefix IS NOT NULL
ORDER BY 1
"""

ZIP_KEY_OVERLAP_SQL = """
WITH c AS (SELECT DISTINCT customer_zip_code_prefix AS z FROM shoppers WHERE customer_zip_code_prefix IS NOT NULL),
s AS (SELECT DISTINCT seller_zip_code_prefix AS z FROM merchants WHERE seller_zip_code_prefix IS NOT NULL)
SELECT (SELECT count(*) FROM (SELECT z FROM c UNION SELECT z FROM s)) AS union_zips,
       (SELECT count(*) FROM c WHERE z NOT IN (SELECT z FROM s)) AS customer_only,
       (SELECT count(*) FROM s WHERE z NOT IN (SELECT z FROM c)) AS seller_only,
       (SELECT count(*) FROM c WHERE z IN (SELECT z FROM s)) AS both
"""

TOP_CUSTOMER_STATES_SQL = """
WITH c AS (SELECT customer_state, count(*) AS customers FROM shoppers WHERE customer_state IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY customers DESC, customer_state)::INT AS rank, customer_state, customers
FROM c ORDER BY customers DESC, customer_state LIMIT 10
"""

CITY_NAME_FOLD_SQL = r"""
SELECT DISTINCT geolocation_city AS city,
       regexp_replace(strip_accents(lower(geolocation_city)), '[^\x00-\x7F]', '', 'g') AS folded
FROM zip_geo
"""

GEOLOCATION_DUPLICATE_CLASSES_SQL = r"""
WITH g AS (SELECT geolocation_zip_code_prefix AS z, geolocation_city AS city, geolocation_state AS st,
                  regexp_replace(strip_accents(lower(geolocation_city)), '[^\x00-\x7F]', '', 'g') AS folded
           FROM zip_geo),
k AS (SELECT z, count(*) AS n_rows, list_sort(list_distinct(list(city))) AS cities,
             list_sort(list_distinct(list(st))) AS states, count(DISTINCT folded) AS n_folded
      FROM g GROUP BY z HAVING count(*) > 1)
SELECT z AS zip_code_prefix, n_rows, cities, states,
       CASE WHEN len(cities) = 1 AND len(states) = 1 THEN 'identical'
            WHEN len(states) = 1 AND n_folded = 1 THEN 'city_variations'
            ELSE 'different_locations' END AS dup_class
FROM k
"""

DUPLICATE_CLASS_TOTALS_SQL = f"""
WITH c AS ({GEOLOCATION_DUPLICATE_CLASSES_SQL}), t AS (SELECT sum(n_rows - 1) AS total FROM c)
SELECT dup_class, count(*) AS zips, sum(n_rows - 1)::BIGINT AS surplus_rows,
       100.0 * sum(n_rows - 1) / max(t.total) AS pct_of_surplus,
       CASE WHEN dup_class IN ('identical', 'city_variations') THEN 1 ELSE 0 END AS safe_to_remove
FROM c, t GROUP BY dup_class
"""


def _customers(spark, source_dir):
    return read_raw(spark, source_dir, "shoppers")


def _sellers(spark, source_dir):
    return read_raw(spark, source_dir, "merchants")


def zip_prefix_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct zip prefixes and their range for customers, sellers and geolocation points."""
    parts = []
    for source, table, col in (("customers", "shoppers", "customer_zip_code_prefix"),
                               ("sellers", "merchants", "seller_zip_code_prefix"),
                               ("geolocation", "zip_geo", "geolocation_zip_code_prefix")):
        parts.append(read_raw(spark, source_dir, table).agg(
            F.count_distinct(col).alias("distinct_zips"), F.min(col).alias("min_zip"),
            F.max(col).alias("max_zip")).select(F.lit(source).alias("source"), "*"))
    return reports.stack(parts)


def metro_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip prefixes and customers inside each of five metropolitan zip ranges."""
    return joins.metro_coverage(spark, _customers(spark, source_dir), _sellers(spark, source_dir))


def zip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zip prefix: customers, sellers, total entities and the prevailing state."""
    return joins.zip_counts(_customers(spark, source_dir), _sellers(spark, source_dir))


def busiest_zip_prefixes(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` zip prefixes with the most customers and sellers together."""
    zs = zip_summary(spark, source_dir)
    top = zs.orderBy(F.col("total_entities").desc(), "zip_code_prefix").limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("total_entities").desc(), "zip_code_prefix")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *zs.columns)


def distinct_zip_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """All distinct zip prefixes used by customers or sellers, ascending."""
    return sets.distinct_union([(_customers(spark, source_dir), "customer_zip_code_prefix"),
                                (_sellers(spark, source_dir), "seller_zip_code_prefix")],
                               "zip_code_prefix")


def zip_key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union, one-sided and shared counts of customer and seller zip prefixes."""
    return sets.key_overlap(_customers(spark, source_dir), "customer_zip_code_prefix",
                            _sellers(spark, source_dir), "seller_zip_code_prefix")


def top_customer_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customer states with the most customers."""
    return agg.top_values(_customers(spark, source_dir), "customer_state", "customers", k=10)


def distinct_buyers_approx(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers (persons) per customer state.

    HyperLogLog++ keeps a fixed-size sketch per state and merges sketches
    map-side, so the cost does not grow with the number of distinct persons.
    """
    return _customers(spark, source_dir).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customer_ids"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers_approx"))


def city_name_fold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct geolocation city with its lower-case, accent-free ASCII fold."""
    cities = read_raw(spark, source_dir, "zip_geo").select(
        F.col("geolocation_city").alias("city")).distinct()
    return cities.select("city", fold_text("city").alias("folded"))


def geolocation_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each repeated zip prefix classed as identical, city variations or different locations."""
    return duplicate_classes(read_raw(spark, source_dir, "zip_geo"))


def duplicate_class_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus geolocation rows per duplicate class and whether they are safe to remove."""
    return class_totals(duplicate_classes(read_raw(spark, source_dir, "zip_geo")))


def zip_level_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip-level geography report in long form (section, item, metric, value).

    Sections: coverage per source, customer/seller prefix overlap, metro
    concentration, the busiest prefixes, and per-state enrichment (customers,
    sellers and distinct prefixes per state, with customers per 100k people).
    """
    customers, sellers = _customers(spark, source_dir), _sellers(spark, source_dir)
    states = read_raw(spark, source_dir, "state_facts")
    per_state_c = customers.groupBy(F.col("customer_state").alias("state_code")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_distinct("customer_zip_code_prefix").alias("customer_zips"))
    per_state_s = sellers.groupBy(F.col("seller_state").alias("state_code")).agg(
        F.count(F.lit(1)).alias("sellers"))
    enrich = (states.select("state_code", "population_2017")
              .join(per_state_c, "state_code", "left").join(per_state_s, "state_code", "left")
              .select("state_code",
                      F.coalesce("customers", F.lit(0)).alias("customers"),
                      F.coalesce("sellers", F.lit(0)).alias("sellers"),
                      F.coalesce("customer_zips", F.lit(0)).alias("customer_zips"),
                      F.try_divide(F.coalesce("customers", F.lit(0)) * 100000.0,
                                   F.col("population_2017")).alias("customers_per_100k")))
    return reports.stack([
        reports.as_report(zip_prefix_coverage(spark, source_dir), "coverage", "source",
                          ["distinct_zips", "min_zip", "max_zip"]),
        reports.as_report(zip_key_overlap(spark, source_dir), "overlap", None,
                          ["union_zips", "customer_only", "seller_only", "both"]),
        reports.as_report(metro_coverage(spark, source_dir), "metro", "metro",
                          ["zip_count", "customer_count"]),
        reports.as_report(busiest_zip_prefixes(spark, source_dir), "busiest",
                          F.concat_ws(":", F.col("rank").cast("string"),
                                      F.col("zip_code_prefix").cast("string"), F.col("state")),
                          ["customer_count", "seller_count", "total_entities"]),
        reports.as_report(enrich, "state_enrichment", "state_code",
                          ["customers", "sellers", "customer_zips", "customers_per_100k"]),
    ])


def distinct_place_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """All distinct states and cities of customers or sellers, exactly as stored."""
    sides = ((_customers(spark, source_dir), "customer"), (_sellers(spark, source_dir), "seller"))
    kinds = [sets.distinct_union([(df, f"{side}_{kind}") for df, side in sides], "name")
             .select(F.lit(kind).alias("kind"), "name") for kind in ("state", "city")]
    return kinds[0].unionByName(kinds[1])
