"""Join operators: orphans, cohorts, zip geography and the analysis views.

Fact-to-fact joins shuffle on their keys and are left to Catalyst and AQE
(which switches to a broadcast at runtime only when a side turns out small,
and splits skewed partitions such as the marketplace's largest seller).  An
explicit ``broadcast`` is used only for sides bounded by construction: the
calendar and indicator dimensions (one row per day of a fixed span) and the
state dimension (one row per state).  Zip ranges are matched without a join,
by filtering an array of the ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Major metropolitan zip-prefix ranges: (name, first prefix, first prefix after).
METRO_RANGES: tuple[tuple[str, int, int], ...] = (
    ("metro_sp", 1000, 20000),
    ("metro_rj", 20000, 24000),
    ("metro_mg", 30000, 33000),
    ("metro_rs", 90000, 95000),
    ("metro_pr", 80000, 83000),
)


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose key has no parent row; a NULL key counts as an orphan.

    An anti join never repeats rows, so the parent's keys needn't be distinct, and
    without an aggregation before the join Spark can split a hot key.
    """
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.join(keys, child[fk] == keys["_pk"], "left_anti")


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Number of orphan rows; children are counted per key first, so a hot key is one row."""
    per_key = child.groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
    return orphan_rows(per_key, fk, parent, pk).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("observed"))


def seller_delivery_performance(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: distinct orders, lines, revenue and on-time share of its delivered orders.

    Lines are first reduced to one row per (seller, order) before the order
    facts join in, so the join moves order-level rows, not item rows.
    """
    per_order = (lines.groupBy("seller_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")))
    facts = orders.select("order_id", "on_time_delivery")
    joined = per_order.join(facts, "order_id")
    delivered = F.col("on_time_delivery").isNotNull()
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").alias("revenue"),
        F.count_if(delivered).alias("delivered_orders"),
        (100.0 * F.avg(F.when(delivered, F.col("on_time_delivery")))).alias("on_time_pct"),
    )


def zip_counts(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per zip prefix: customers, sellers and the prevailing state.

    State is the most frequent customer state of the prefix, else the most
    frequent seller state; ties take the smallest text.  Counting per
    (zip, state) first keeps the mode computation to small grouped rows.
    """
    def side(df: DataFrame, zip_col: str, state_col: str, prefix: str) -> DataFrame:
        per_state = (df.where(F.col(zip_col).isNotNull())
                     .groupBy(F.col(zip_col).alias("zip_code_prefix"), F.col(state_col).alias("st"))
                     .agg(F.count(F.lit(1)).alias("n")))
        return per_state.groupBy("zip_code_prefix").agg(
            F.sum("n").cast("bigint").alias(f"{prefix}_count"),
            # the top (count desc, state asc) pair; NULL states never win over a value
            F.min(F.struct(F.col("st").isNull().alias("isnull"), (-F.col("n")).alias("neg"),
                           F.col("st").alias("st"))).alias(f"_{prefix}_mode"))

    c = side(customers, "customer_zip_code_prefix", "customer_state", "customer")
    s = side(sellers, "seller_zip_code_prefix", "seller_state", "seller")
    both = c.join(s, "zip_code_prefix", "full")
    cc = F.coalesce(F.col("customer_count"), F.lit(0)).cast("bigint")
    sc = F.coalesce(F.col("seller_count"), F.lit(0)).cast("bigint")
    state = F.when(cc > 0, F.col("_customer_mode.st")).otherwise(F.col("_seller_mode.st"))
    return both.select("zip_code_prefix", state.alias("state"), cc.alias("customer_count"),
                       sc.alias("seller_count"), (cc + sc).alias("total_entities"))


def metro_coverage(spark: SparkSession, customers: DataFrame, sellers: DataFrame,
                   ranges: tuple[tuple[str, int, int], ...] = METRO_RANGES) -> DataFrame:
    """Distinct zip prefixes (customers and sellers pooled) and customers per metro range.

    Prefixes are aggregated first (one row per prefix), then matched to the
    five ranges by filtering an array of the ranges (no join); empty ranges report 0.
    """
    per_zip = (customers.select(F.col("customer_zip_code_prefix").alias("z"),
                                F.lit(1).alias("is_customer"))
               .unionByName(sellers.select(F.col("seller_zip_code_prefix").alias("z"),
                                           F.lit(0).alias("is_customer")))
               .where(F.col("z").isNotNull())
               .groupBy("z").agg(F.sum("is_customer").cast("bigint").alias("customers")))
    spans = F.array(*[F.struct(F.lit(m).alias("metro"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
                      for m, lo, hi in ranges])
    inside = F.filter(spans, lambda r: (F.col("z") >= r["lo"]) & (F.col("z") < r["hi"]))
    matched = (per_zip.select("customers", F.explode(inside).alias("r"))
               .select("customers", F.col("r.metro").alias("metro")))
    agg = matched.groupBy("metro").agg(F.count(F.lit(1)).alias("zip_count"),
                                       F.sum("customers").cast("bigint").alias("customer_count"))
    names = spark.createDataFrame([(m,) for m, _, _ in ranges], "metro STRING")
    return (names.join(agg, "metro", "left")
            .select("metro", F.coalesce("zip_count", F.lit(0)).cast("bigint").alias("zip_count"),
                    F.coalesce("customer_count", F.lit(0)).cast("bigint").alias("customer_count")))


def cohort_sales(products: DataFrame, lines: DataFrame, cohort: str = "cohort") -> DataFrame:
    """Per product cohort: products, their lines, products sold, revenue and mean price.

    ``products`` carries (product_id, cohort).  Lines are reduced to one row
    per product before the join, so a best-selling product is a single row.
    """
    per_product = (lines.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    joined = products.join(per_product, "product_id", "left")
    return joined.groupBy(cohort).agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("item_rows"),
        F.count_if(F.col("lines") > 0).alias("products_sold"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        (F.sum("revenue") / F.sum("lines")).alias("mean_price"),
    )


ORDER_ANALYSIS_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_date",
    "customer_state", "customer_city", "weekday", "month", "season", "is_holiday",
    "is_weekend", "is_shopping_holiday", "christmas_season", "usd_brl_rate", "selic_target",
    "usd_brl_volatility", "region", "gdp_per_capita_2017", "economic_tier",
    "internet_penetration_pct", "delivery_days", "on_time_delivery",
)


def order_analysis(orders: DataFrame, customers: DataFrame, calendar: DataFrame,
                   indicators: DataFrame, states: DataFrame) -> DataFrame:
    """One row per order with customer, calendar, economic, state and delivery context.

    The customer join is fact-to-fact (shuffled on customer_id); the calendar,
    indicator and state sides are bounded dimensions and are broadcast.
    """
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      F.to_date("order_purchase_timestamp").alias("order_date"),
                      "delivery_days", "on_time_delivery")
    cust = customers.select("customer_id", "customer_state", "customer_city")
    cal = calendar.select(F.col("purchase_date").alias("order_date"), "weekday", "month", "season",
                          "is_holiday", "is_weekend", "is_shopping_holiday", "christmas_season")
    ind = indicators.select(F.col("date").alias("order_date"), "usd_brl_rate", "selic_target",
                            "usd_brl_volatility")
    st = states.select(F.col("state_code").alias("customer_state"), "region",
                       "gdp_per_capita_2017", "economic_tier", "internet_penetration_pct")
    return (o.join(cust, "customer_id", "left")
            .join(F.broadcast(cal), "order_date", "left")
            .join(F.broadcast(ind), "order_date", "left")
            .join(st, "customer_state", "left")
            .select(*ORDER_ANALYSIS_COLUMNS))


def regional_performance(states: DataFrame, customers: DataFrame, orders: DataFrame,
                         customer_key: str = "customer_id") -> DataFrame:
    """Orders and distinct ordering customers per state; empty states report 0.

    Orders are counted per customer before joining customers, then counted per
    state before joining the (27-row) state dimension.
    """
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    cust = customers.select("customer_id", F.col("customer_state").alias("state_code"),
                            F.col(customer_key).alias("_ck"))
    per_state = (per_customer.join(cust, "customer_id")
                 .groupBy("state_code")
                 .agg(F.sum("n").cast("bigint").alias("total_orders"),
                      F.count_distinct("_ck").alias("unique_customers")))
    return (states.join(per_state, "state_code", "left")
            .select("region", "state_code", "state_name",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
                    "population_2017", "gdp_per_capita_2017", "economic_tier"))
