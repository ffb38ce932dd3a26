"""Cleaning operators: order facts, delivery metrics, dimension patches, dedup.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation.  Choosing
one row per key is done with a grouped ``min`` over a struct whose leading
fields encode the preference.  For orders Spark pre-aggregates on the map side
before the shuffle: a key holding a third of all rows still shrinks to one row
per partition before it moves.  Where few rows share a key, they are dealt into
small parts instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timestamps import floor_days_between, parse_timestamp

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The warehouse's order statuses, in the preference order used when one order
# id arrives in several extracts (the most advanced state wins).
ORDER_STATUSES = (
    "delivered", "canceled", "unavailable", "shipped",
    "invoiced", "processing", "approved", "created",
)

RAW_ORDER_COLUMNS = ("order_id", "customer_id", "order_status") + ORDER_TIMESTAMPS

FACT_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status",
) + ORDER_TIMESTAMPS + ("delivery_days", "delivery_vs_estimate", "on_time_delivery")

# Accepted purchase window for fact orders: [start, end).
PURCHASE_WINDOW = ("2016-01-01 00:00:00", "2019-01-01 00:00:00")
MAX_DELIVERY_DAYS = 365
MAX_ESTIMATE_GAP_DAYS = 365


def normalize_status(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def status_rank(status: Column) -> Column:
    """Position of a normalised status in ORDER_STATUSES; unknown ones last."""
    expr = F.lit(len(ORDER_STATUSES))
    for i, s in reversed(list(enumerate(ORDER_STATUSES))):
        expr = F.when(status == s, F.lit(i)).otherwise(expr)
    return expr


def text_order_key(cols: tuple[str, ...]) -> Column:
    """Struct comparing columns left to right as text, NULL after any value."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).cast("string").alias(f"v{i}"))
    return F.struct(*fields)


def delivery_metrics(df: DataFrame,
                     purchase: str = "order_purchase_timestamp",
                     delivered: str = "order_delivered_customer_date",
                     estimated: str = "order_estimated_delivery_date") -> DataFrame:
    """Adds delivery_days, delivery_vs_estimate and on_time_delivery.

    Days are floored elapsed time.  A negative delivery_days becomes NULL; less
    than a day past the estimate is on time; delivered without an estimate is
    late (0); not delivered leaves on_time_delivery NULL.
    """
    days = floor_days_between(purchase, delivered).cast("int")
    vs_estimate = floor_days_between(estimated, delivered).cast("int")
    on_time = (F.when(F.col(delivered).isNull(), F.lit(None).cast("int"))
               .when(vs_estimate <= 0, F.lit(1))
               .otherwise(F.lit(0)))
    return df.withColumns({
        "delivery_days": F.when(days >= 0, days),
        "delivery_vs_estimate": vs_estimate,
        "on_time_delivery": on_time,
    })


def order_candidates(shop_orders: DataFrame, with_variants: bool = False) -> DataFrame:
    """One parsed candidate row per order id, before any quarantine.

    Rows of one order id are ranked by: most parseable timestamps, then status
    preference, then the raw row that sorts first comparing its columns as text
    (NULL last).  The ranking struct carries the raw text itself, so the chosen
    row needs no second copy.  With ``with_variants``, ``raw_variants`` is 1
    when all rows of the id are identical and 2 when they differ (the id
    breaks the primary key).
    """
    parsed_ts = [parse_timestamp(c) for c in ORDER_TIMESTAMPS]
    filled = sum((t.isNotNull().cast("int") for t in parsed_ts), F.lit(0))
    status = normalize_status("order_status")
    pick = F.struct((-filled).alias("fewer_timestamps"), status_rank(status).alias("status_rank"),
                    text_order_key(RAW_ORDER_COLUMNS).alias("raw_text"))
    aggs = [F.min(pick).alias("pick")]
    if with_variants:
        raw_row = F.struct(*[F.col(c) for c in RAW_ORDER_COLUMNS])
        aggs += [F.min(raw_row).alias("lo"), F.max(raw_row).alias("hi")]
    chosen = shop_orders.groupBy("order_id").agg(*aggs)
    raw = {c: F.col(f"pick.raw_text.v{i}") for i, c in enumerate(RAW_ORDER_COLUMNS)}
    cols = [F.col("order_id"),
            raw["customer_id"].alias("customer_id"),
            normalize_status(raw["order_status"]).alias("order_status"),
            *[parse_timestamp(raw[c]).alias(c) for c in ORDER_TIMESTAMPS]]
    if with_variants:
        cols.append(F.when(F.col("lo").eqNullSafe(F.col("hi")), 1).otherwise(2).alias("raw_variants"))
    return delivery_metrics(chosen.select(*cols))


def order_quarantine_rule(purchase_window: tuple[str, str] = PURCHASE_WINDOW) -> Column:
    """The first warehouse rule a candidate order breaks, NULL when it passes."""
    lo, hi = (F.lit(v).cast("timestamp_ntz") for v in purchase_window)
    purchase = F.col("order_purchase_timestamp")
    dve = F.col("delivery_vs_estimate")
    return (F.when(F.col("customer_id").isNull(), "not_null_customer_id")
            .when(~F.col("order_status").isin(*ORDER_STATUSES) | F.col("order_status").isNull(),
                  "status_allowed")
            .when(purchase.isNull() | (purchase < lo) | (purchase >= hi), "purchase_range")
            .when(F.col("delivery_days") > MAX_DELIVERY_DAYS, "delivery_days_range")
            .when((dve < -MAX_ESTIMATE_GAP_DAYS) | (dve > MAX_ESTIMATE_GAP_DAYS),
                  "delivery_vs_estimate_range"))


def label_fact_orders(shop_orders: DataFrame) -> DataFrame:
    """Candidates with a ``quarantine_rule`` column (NULL for kept orders)."""
    return (order_candidates(shop_orders)
            .withColumn("quarantine_rule", order_quarantine_rule())
            .select(*FACT_ORDER_COLUMNS, "quarantine_rule"))


def fact_orders(shop_orders: DataFrame) -> DataFrame:
    """Cleaned order facts: one row per kept order id."""
    labelled = label_fact_orders(shop_orders)
    return labelled.where(F.col("quarantine_rule").isNull()).select(*FACT_ORDER_COLUMNS)


def with_purchase_date(orders: DataFrame, name: str = "purchase_date") -> DataFrame:
    return orders.withColumn(name, F.to_date("order_purchase_timestamp"))


def fill_unknown(df: DataFrame, col: str, value: str = "unknown") -> DataFrame:
    """NULL in ``col`` replaced by ``value``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def in_small_parts(df: DataFrame, key: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` over rows dealt by ``key``, for large tables with few rows a key.

    There, an aggregation alone first gathers or sorts a whole file split and drops
    hardly a row.  Here each task works through its small parts one after another, so
    little is in memory at once, and few tasks keep small tables in few files.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return step(df.repartition(parts, key)).coalesce(max(spark.sparkContext.defaultParallelism, parts // 8))


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df.distinct()`` for large tables with few repeats; dealt by whole rows, so no hot key fills a part."""
    dealt = df.withColumn("_deal", F.hash(*df.columns))
    return in_small_parts(dealt, "_deal", DataFrame.distinct).drop("_deal")


def first_row_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The row that sorts first on ``order_cols`` for each value of ``key``.

    Implemented as a grouped min over a struct, for keys that few rows share.
    """
    payload = [c for c in df.columns if c not in order_cols]
    first = F.min(F.struct(*[F.col(c) for c in order_cols],
                           F.struct(*[F.col(c) for c in payload]).alias("row")))
    picked = in_small_parts(df, key, lambda rows: rows.groupBy(key).agg(first.alias("pick")))
    return picked.select(*[F.col(f"pick.row.{c}").alias(c) for c in payload])


def patch_categories(categories: DataFrame, products: DataFrame,
                     unknown: str = "unknown") -> DataFrame:
    """The category lookup plus categories products use but it lacks, plus 'unknown'.

    Added categories translate to themselves.  The anti join shuffles on the
    category name (AQE turns it into a broadcast at runtime when the distinct
    set is small); whether 'unknown' already exists is a scalar subquery.
    """
    key = "product_category_name"
    used = (products.select(key).where(F.col(key).isNotNull()).distinct()
            .join(categories.select(key), key, "left_anti")
            .withColumn("product_category_name_english", F.col(key)))
    base = categories.unionByName(used)
    present = base.where(F.col(key) == unknown).agg(F.count(F.lit(1)) > 0).scalar()
    extra = (base.sparkSession.range(1)
             .select(F.lit(unknown).alias(key),
                     F.lit(unknown).alias("product_category_name_english"))
             .where(~present))
    return base.unionByName(extra)


def enrich_states(states: DataFrame,
                  metro_states: tuple[str, ...] = ("SP", "RJ", "MG", "RS", "PR", "SC", "DF"),
                  tiers: tuple[tuple[float, str], ...] = (
                      (50.0, "High"), (30.0, "Upper-Middle"), (20.0, "Middle")),
                  lowest_tier: str = "Lower-Middle") -> DataFrame:
    """State attributes plus density, economic tier and the major-metro flag.

    Density is NULL when population or area is missing or the area is 0; the
    tier is NULL when GDP per head is missing.
    """
    gdp = F.col("gdp_per_capita_2017")
    tier = F.when(gdp.isNull(), F.lit(None).cast("string"))
    for threshold, name in tiers:
        tier = tier.when(gdp >= threshold, name)
    tier = tier.otherwise(lowest_tier)
    area = F.col("area_km2")
    return states.withColumns({
        "population_density": F.when(area != 0, F.col("population_2017") / area),
        "economic_tier": tier,
        "is_major_metro": F.col("state_code").isin(*metro_states).cast("int"),
    })
