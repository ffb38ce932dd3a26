"""The warehouse load and everything that reads the published warehouse.

``load_warehouse`` builds all twelve tables parents first.  Each table is
written once into a fresh version folder with its rejected rows kept in a
quarantine partition (labelled with the rule they break); children are gated
against the *published* parents read back from disk, which also cuts the
lineage between stages.  Only when every table is written does the manifest
get the row that makes the version visible, so readers never see a partial
load, and a rerun after a stop publishes a new version instead of adding to
an old one.

Jobs over the published warehouse (views, checks, summaries) resolve the
newest committed version built from the same source folder and load one
only when none exists.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.timestamps import parse_timestamp
from vitrine.operators import cleaning, joins, validation
from vitrine.operators.calendar import calendar_dimension as build_calendar
from vitrine.plans.calendar_study import CALENDAR_SQL
from vitrine.plans.dimensions import STATE_DIMENSION_SQL, review_frame
from vitrine.plans.facts import FACT_ORDERS_SQL
from vitrine.plans.gating import RULE, write_gated
from vitrine.plans.indicators import INDICATOR_DIMENSION_SQL, indicator_frame
from vitrine.sources.raw import ExtractTables, RawTables
from vitrine.sources.store import VersionedWarehouse, observe_write

# Load order: every parent precedes its children.
WAREHOUSE_TABLES = (
    "dim_states", "dim_product_categories", "dim_customers", "dim_sellers", "dim_products",
    "fact_orders", "dim_order_items", "dim_payments", "dim_reviews", "dim_holidays",
    "dim_economic_indicators", "dim_geolocation",
)

# Row-count rules for the published relations: (relation, comparison, threshold).
ROW_COUNT_RULES: tuple[tuple[str, str, int], ...] = (
    ("dim_states", "=", 27),
    ("dim_product_categories", ">=", 71),
    ("dim_customers", ">", 90000),
    ("dim_sellers", ">", 3000),
    ("dim_products", ">", 30000),
    ("fact_orders", ">", 90000),
    ("dim_order_items", ">", 100000),
    ("dim_payments", ">", 100000),
    ("dim_reviews", ">", 90000),
    ("dim_holidays", ">", 700),
    ("dim_economic_indicators", ">", 700),
    ("dim_geolocation", ">", 700000),
    ("vw_order_analysis", ">", 0),
    ("vw_regional_performance", ">", 0),
)

# Parent-child relationships validated after the load: (child, column, parent, key).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("fact_orders", "customer_id", "dim_customers", "customer_id"),
    ("dim_customers", "customer_state", "dim_states", "state_code"),
    ("dim_sellers", "seller_state", "dim_states", "state_code"),
    ("dim_products", "product_category_name", "dim_product_categories", "product_category_name"),
    ("dim_order_items", "product_id", "dim_products", "product_id"),
    ("dim_order_items", "seller_id", "dim_sellers", "seller_id"),
    ("dim_order_items", "order_id", "fact_orders", "order_id"),
    ("dim_payments", "order_id", "fact_orders", "order_id"),
    ("dim_reviews", "order_id", "fact_orders", "order_id"),
)

NOT_NULL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("fact_orders", "customer_id"),
    ("fact_orders", "order_status"),
    ("fact_orders", "order_purchase_timestamp"),
    ("dim_products", "product_category_name"),
    ("dim_customers", "customer_state"),
)

UNIQUE_KEYS: tuple[tuple[str, str], ...] = (
    ("fact_orders", "order_id"),
    ("dim_reviews", "review_id"),
    ("dim_products", "product_id"),
)

ORDER_DATE_BOUNDS = ("2016-01-01 00:00:00", "2020-01-01 00:00:00")
DELIVERY_DAYS_RANGE = (0, 100, 100)  # low, high, rows tolerated before REVIEW

CUSTOMER_MISSING = "customer_missing"


# DuckDB statements restating the published tables the views read, over the raw views.
PUBLISHED_CTES = f"""
st AS ({STATE_DIMENSION_SQL}),
cust AS (SELECT DISTINCT * FROM shoppers
         WHERE customer_state IS NULL OR customer_state IN (SELECT state_code FROM st)),
fo AS (SELECT * FROM ({FACT_ORDERS_SQL}) WHERE customer_id IN (SELECT customer_id FROM cust)),
cal AS ({CALENDAR_SQL}),
ind AS ({INDICATOR_DIMENSION_SQL})
"""

REGIONAL_DELIVERY_PERFORMANCE_SQL = f"""
WITH {PUBLISHED_CTES},
placed AS (SELECT (SELECT max(region) FROM st WHERE state_code = customer_state) AS region, customer_state,
                  delivery_days, on_time_delivery
           FROM fo JOIN cust USING (customer_id))
SELECT region, customer_state, count(*) AS orders, count(delivery_days) AS with_delivery_days,
       avg(delivery_days) AS avg_delivery_days, 100.0 * avg(on_time_delivery) AS on_time_pct
FROM placed GROUP BY ALL
"""


def _passes(df: DataFrame) -> DataFrame:
    return df.withColumn(RULE, F.lit(None).cast("string"))


def gate_reference(df: DataFrame, fk: str, parent: DataFrame, pk: str, rule: str) -> DataFrame:
    """Labels rows whose non-NULL ``fk`` has no ``pk`` in the published parent.

    The earlier rule of a row is kept; NULL keys pass.  ``pk`` must be unique in
    ``parent``: an aggregation before the join would keep Spark from splitting a
    hot key.
    """
    keys = parent.select(F.col(pk).alias(f"_pk_{fk}")).withColumn(f"_hit_{fk}", F.lit(True))
    joined = df.join(keys, df[fk] == keys[f"_pk_{fk}"], "left")
    broken = F.col(fk).isNotNull() & F.col(f"_hit_{fk}").isNull()
    return (joined.withColumn(RULE, F.coalesce(F.col(RULE), F.when(broken, F.lit(rule))))
            .drop(f"_pk_{fk}", f"_hit_{fk}"))


def label_customers(shoppers: DataFrame, states: DataFrame) -> DataFrame:
    return gate_reference(_passes(cleaning.distinct_rows(shoppers)), "customer_state", states, "state_code",
                          "customer_state_not_a_state")


def label_orders(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    return gate_reference(cleaning.label_fact_orders(shop_orders), "customer_id", customers, "customer_id",
                          CUSTOMER_MISSING)


def label_items(order_lines: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    src = _passes(cleaning.distinct_rows(order_lines).withColumn("shipping_limit_date", parse_timestamp("shipping_limit_date")))
    src = gate_reference(src, "product_id", products, "product_id", "product_missing")
    return gate_reference(src, "seller_id", sellers, "seller_id", "seller_missing")


def label_reviews(ordered_reviews: DataFrame) -> DataFrame:
    """Reviews with the place where they landed, which decides between rows of later extracts."""
    score = F.col("review_score")
    return review_frame(ordered_reviews, with_place=True).withColumn(
        RULE, F.when(score.isNotNull() & ((score < 1) | (score > 5)), "review_score_range"))


class WarehouseLoad:
    """One run of the load into a new version of the warehouse.

    The raw tables come from ``source_dir``, or from ``raw`` under that name.
    """

    def __init__(self, spark: SparkSession, source_dir: str, raw: ExtractTables | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.raw = raw or RawTables(spark, source_dir)
        self.wh = VersionedWarehouse.for_source(spark, source_dir)
        self.version = self.wh.new_version()
        self.counts: dict[str, dict] = {}

    def put(self, name: str, labelled: DataFrame, columns: list[str]) -> DataFrame:
        path = self.wh.table_path(self.version, name)
        self.counts[name] = write_gated(labelled.select(*columns, RULE), path)
        return published_table(self.spark, path, columns)

    def keys(self, name: str, table: DataFrame, key: str) -> DataFrame:
        """The distinct keys of a published parent, written so that joins read them as unique."""
        path = self.wh.table_path(self.version, f"keys_{name}")
        observe_write(cleaning.distinct_rows(table.select(key).where(F.col(key).isNotNull())), path)
        return self.spark.read.parquet(path)

    def _states(self) -> DataFrame:
        src = cleaning.enrich_states(self.raw.state_facts.distinct())
        return self.keys("states", self.put("dim_states", _passes(src), src.columns), "state_code")

    def _categories(self) -> DataFrame:
        src = cleaning.patch_categories(self.raw.category_names.distinct(),
                                        self.raw.catalog_products.distinct())
        return self.keys("categories", self.put("dim_product_categories", _passes(src), src.columns),
                         "product_category_name")

    def _customers(self, states: DataFrame) -> DataFrame:
        src = label_customers(self.raw.shoppers, states)
        return self.keys("customers", self.put("dim_customers", src, self.raw.shoppers.columns), "customer_id")

    def _sellers(self, states: DataFrame) -> DataFrame:
        src = gate_reference(_passes(cleaning.distinct_rows(self.raw.merchants)), "seller_state", states,
                             "state_code", "seller_state_not_a_state")
        return self.keys("sellers", self.put("dim_sellers", src, self.raw.merchants.columns), "seller_id")

    def _products(self, categories: DataFrame) -> DataFrame:
        filled = cleaning.fill_unknown(cleaning.distinct_rows(self.raw.catalog_products), "product_category_name")
        src = gate_reference(_passes(filled), "product_category_name", categories,
                             "product_category_name", "category_not_a_category")
        return self.keys("products", self.put("dim_products", src, self.raw.catalog_products.columns), "product_id")

    def _orders(self, customers: DataFrame) -> DataFrame:
        return self.put("fact_orders", label_orders(self.raw.shop_orders, customers),
                        list(cleaning.FACT_ORDER_COLUMNS))

    def _items(self, products: DataFrame, sellers: DataFrame) -> DataFrame:
        return self.put("dim_order_items", label_items(self.raw.order_lines, products, sellers),
                        self.raw.order_lines.columns)

    def _payments(self) -> DataFrame:
        return self.put("dim_payments", _passes(cleaning.distinct_rows(self.raw.order_payments)),
                        self.raw.order_payments.columns)

    def _reviews(self) -> DataFrame:
        reviews = label_reviews(self.raw.ordered("order_reviews"))
        return self.put("dim_reviews", reviews, list(reviews.columns[:-1]))

    def _holidays(self) -> DataFrame:
        cal = build_calendar(self.spark, self.raw.holiday_dates.distinct())
        return self.put("dim_holidays", _passes(cal), cal.columns)

    def _indicators(self) -> DataFrame:
        ind = indicator_frame(self.spark, self.raw.series_payloads.distinct())
        return self.put("dim_economic_indicators", _passes(ind), ind.columns)

    def _geolocation(self) -> DataFrame:
        return self.put("dim_geolocation", _passes(cleaning.distinct_rows(self.raw.zip_geo)),
                        self.raw.zip_geo.columns)

    def run(self, parallelism: int = 4) -> DataFrame:
        """Writes every table, parents before children, then commits the version.

        Tables that do not depend on each other are written as concurrent
        Spark jobs (submitted from a small thread pool), so the cluster is not
        left idle by one small dimension while the facts wait.  A failure in
        any table stops the load before the commit.
        """
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            roots = {name: pool.submit(fn) for name, fn in (
                ("dim_states", self._states), ("dim_product_categories", self._categories),
                ("dim_payments", self._payments), ("dim_reviews", self._reviews),
                ("dim_holidays", self._holidays), ("dim_economic_indicators", self._indicators),
                ("dim_geolocation", self._geolocation))}
            states = roots["dim_states"].result()
            customers_f = pool.submit(self._customers, states)
            sellers_f = pool.submit(self._sellers, states)
            products_f = pool.submit(self._products, roots["dim_product_categories"].result())
            orders_f = pool.submit(self._orders, customers_f.result())
            items_f = pool.submit(self._items, products_f.result(), sellers_f.result())
            for f in [orders_f, items_f, *roots.values()]:
                f.result()

        self.wh.commit(self.version, self.source_dir, list(WAREHOUSE_TABLES))
        published = Warehouse(self.spark, self.wh, self.version)
        published.register_views()
        rows = [(name, int(self.counts[name]["row_count"]), int(self.counts[name]["quarantined_count"]))
                for name in WAREHOUSE_TABLES]
        return self.spark.createDataFrame(
            rows, "table_name STRING, row_count BIGINT, quarantined_count BIGINT")


def published_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).where(F.col("gate") == "pass").select(*columns)


class Warehouse:
    """The published tables of one committed version.

    ``segments`` names the versions whose folders hold a table's rows, for tables that
    aren't wholly in the folder of this one.
    """

    def __init__(self, spark: SparkSession, wh: VersionedWarehouse, version: str,
                 segments: dict[str, list[str]] | None = None):
        self.spark = spark
        self.wh = wh
        self.version = version
        self.segments = segments or {}

    def stored_in(self, name: str) -> list[str]:
        return self.segments.get(name, [self.version])

    def rows(self, name: str) -> DataFrame:
        """All rows of a table, rejected ones too, each with its ``segment``."""
        parts = [self.spark.read.parquet(self.wh.table_path(v, name)).withColumn("segment", F.lit(v))
                 for v in self.stored_in(name)]
        return reduce(DataFrame.unionByName, parts)

    def table(self, name: str) -> DataFrame:
        return self.rows(name).where(F.col("gate") == "pass").drop("gate", "segment", "landed", RULE)

    def quarantine(self, name: str) -> DataFrame:
        return self.rows(name).where(F.col("gate") == "quarantine").drop("gate", "segment", "landed")

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def order_analysis(self) -> DataFrame:
        return joins.order_analysis(self.fact_orders, self.dim_customers, self.dim_holidays,
                                    self.dim_economic_indicators, self.dim_states)

    def regional_performance(self) -> DataFrame:
        return joins.regional_performance(self.dim_states, self.dim_customers, self.fact_orders)

    def register_views(self) -> None:
        self.order_analysis().createOrReplaceTempView("vw_order_analysis")
        self.regional_performance().createOrReplaceTempView("vw_regional_performance")

    def relations(self) -> dict[str, DataFrame]:
        rel = {name: self.table(name) for name in WAREHOUSE_TABLES}
        rel["vw_order_analysis"] = self.order_analysis()
        rel["vw_regional_performance"] = self.regional_performance()
        return rel


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads every raw input into a new published version of the star schema.

    Returns one row per table: published row count and quarantined rows.
    """
    return WarehouseLoad(spark, source_dir).run()


def current_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The newest published warehouse built from ``source_dir``, loading one if none exists."""
    wh = VersionedWarehouse.for_source(spark, source_dir)
    cur = wh.current()
    if cur is None or cur["source"] != source_dir:
        WarehouseLoad(spark, source_dir).run()
        cur = wh.current()
    return Warehouse(spark, wh, cur["version"], cur["segments"])


def order_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One analysis row per published fact order with its full context."""
    return current_warehouse(spark, source_dir).order_analysis()


def regional_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and ordering customers per state (empty states at 0)."""
    return current_warehouse(spark, source_dir).regional_performance()


def warehouse_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: orders, customers, products, sellers and two delivery KPIs."""
    w = current_warehouse(spark, source_dir)
    facts = w.fact_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.round(F.avg("delivery_days"), 1).alias("avg_delivery_days"),
        F.round(100.0 * F.avg("on_time_delivery"), 1).alias("on_time_pct"))
    counts = {a: w.table(t).agg(F.count(F.lit(1))).scalar()
              for t, a in (("dim_customers", "total_customers"), ("dim_products", "total_products"),
                           ("dim_sellers", "total_sellers"))}
    return facts.select("total_orders", *[c.alias(a) for a, c in counts.items()],
                        "avg_delivery_days", "on_time_pct")


def regional_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, mean delivery days and on-time share per customer region and state."""
    oa = order_analysis(spark, source_dir)
    return oa.groupBy("region", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivery_days").alias("with_delivery_days"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        (100.0 * F.avg("on_time_delivery")).alias("on_time_pct"))


def delivery_days_quantiles_approx(spark: SparkSession, source_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-day quartiles and 90th percentile per customer state.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy) and merges sketches map-side, so no group's values are ever
    gathered in one place.
    """
    oa = order_analysis(spark, source_dir).where(F.col("delivery_days").isNotNull())
    q = oa.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delivery_days", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"))
    return q.select("customer_state", "n", *[F.col("_q")[i].cast("int").alias(name)
                                             for i, name in enumerate(("p25", "p50", "p75", "p90"))])


def _section_checks(w: Warehouse, section: str) -> DataFrame:
    t = w.table
    if section == "row_counts":
        return validation.check_row_counts(w.relations(), ROW_COUNT_RULES)
    if section == "references":
        return validation.check_references(
            [(c, t(c), fk, p, t(p), pk) for c, fk, p, pk in REFERENCES])
    if section == "not_null":
        return validation.check_not_null([(tb, t(tb), c) for tb, c in NOT_NULL_COLUMNS])
    if section == "value_range":
        lo, hi, tol = DELIVERY_DAYS_RANGE
        return validation.union_all([
            validation.check_value_range("review_score_1_5", t("dim_reviews"), "review_score", 1, 5),
            validation.check_value_range("delivery_days_0_100", t("fact_orders"), "delivery_days",
                                         lo, hi, tolerance=tol, over_tolerance="REVIEW"),
        ])
    if section == "unique_keys":
        return validation.check_unique_keys([(tb, t(tb), c) for tb, c in UNIQUE_KEYS])
    raise ValueError(section)


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the twelve tables and two views against fixed thresholds."""
    return _section_checks(current_warehouse(spark, source_dir), "row_counts")


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts for the nine parent-child relationships."""
    return _section_checks(current_warehouse(spark, source_dir), "references")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the five critical columns."""
    return _section_checks(current_warehouse(spark, source_dir), "not_null")


def check_value_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores outside 1-5 and delivery days outside 0-100."""
    return _section_checks(current_warehouse(spark, source_dir), "value_range")


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys of orders, reviews and products."""
    return _section_checks(current_warehouse(spark, source_dir), "unique_keys")


def check_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest purchase within the expected years, else REVIEW."""
    w = current_warehouse(spark, source_dir)
    return validation.check_date_range(w.fact_orders, "order_purchase_timestamp", *ORDER_DATE_BOUNDS)


def _check_row(section: str, name: str, observed: Column, ok: Column, otherwise: str = "FAIL") -> Column:
    return F.struct(F.lit(section).alias("section"), F.lit(name).alias("check_name"),
                    observed.cast("string").alias("observed"), F.when(ok, "PASS").otherwise(otherwise).alias("status"))


def fused_checks(w: Warehouse) -> DataFrame:
    """All 34 checks with one aggregation per relation.

    Every count, NULL, uniqueness, range and date check of a table is one
    column of that table's single aggregation, whose one row is exploded into
    (section, check_name, observed, status).  References count the child's rows
    per key before looking for the parent.
    """
    rel = w.relations()
    specs: dict[str, list[tuple[str, str, Column, Column]]] = {}

    def add(table: str, section: str, name: str, observed: Column, ok) -> None:
        specs.setdefault(table, []).append((section, name, observed, ok))

    ops = {"=": lambda c, t: c == t, ">=": lambda c, t: c >= t, ">": lambda c, t: c > t}
    for table, op, threshold in ROW_COUNT_RULES:
        section = "views" if table.startswith("vw_") else "row_counts"
        add(table, section, table, F.count(F.lit(1)), lambda c, op=op, t=threshold: ops[op](c, t))
    for table, col in NOT_NULL_COLUMNS:
        add(table, "not_null", f"{table}.{col}", F.count_if(F.col(col).isNull()), lambda c: c == 0)
    score = F.col("review_score")
    add("dim_reviews", "value_range", "review_score_1_5",
        F.count_if(score.isNotNull() & ((score < 1) | (score > 5))), lambda c: c == 0)
    lo, hi, tol = DELIVERY_DAYS_RANGE
    days = F.col("delivery_days")
    add("fact_orders", "value_range", "delivery_days_0_100",
        F.count_if(days.isNotNull() & ((days < lo) | (days > hi))), lambda c: c < tol)
    for table, col in UNIQUE_KEYS:
        add(table, "unique_keys", f"{table}.{col}", F.count(F.lit(1)) - F.count_distinct(col),
            lambda c: c == 0)

    parts = []
    for table, checks in specs.items():
        wide = rel[table].agg(*[obs.alias(f"c{i}") for i, (_, _, obs, _) in enumerate(checks)])
        rows = F.array(*[_check_row(section, name, F.col(f"c{i}"), ok(F.col(f"c{i}")),
                                    "REVIEW" if name == "delivery_days_0_100" else "FAIL")
                         for i, (section, name, _, ok) in enumerate(checks)])
        parts.append(wide.select(F.explode(rows).alias("r")).select("r.*"))
    for child, fk, parent, pk in REFERENCES:
        orphans = joins.orphan_count(rel[child], fk, rel[parent], pk)
        parts.append(orphans.select(_check_row("references", f"{child}.{fk}->{parent}.{pk}", F.col("observed"),
                                               F.col("observed") == 0).alias("r")).select("r.*"))

    dates = validation.check_date_range(rel["fact_orders"], "order_purchase_timestamp", *ORDER_DATE_BOUNDS)
    parts.append(dates.select(F.lit("date_range").alias("section"),
                              F.lit("fact_orders.order_purchase_timestamp").alias("check_name"),
                              F.concat_ws(" .. ", F.col("earliest").cast("string"),
                                          F.col("latest").cast("string")).alias("observed"),
                              "status"))
    return validation.union_all(parts)


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 34 checks stacked into one sectioned report.

    Columns: section, ordinal (position within the report), check_name,
    observed (as text, so counts and date ranges share a column) and status.
    """
    checks = fused_checks(current_warehouse(spark, source_dir))
    ordinal = F.lit(None).cast("int")
    for i, (section, name) in enumerate(report_check_names(), start=1):
        hit = (F.col("section") == section) & (F.col("check_name") == name)
        ordinal = F.when(hit, F.lit(i)).otherwise(ordinal)
    return checks.select("section", ordinal.alias("ordinal"), "check_name", "observed", "status")


def report_check_names() -> list[tuple[str, str]]:
    """The 34 (section, check name) pairs in report order."""
    counts = [r[0] for r in ROW_COUNT_RULES]
    return ([("row_counts", c) for c in counts if not c.startswith("vw_")]
            + [("references", f"{c}.{fk}->{p}.{pk}") for c, fk, p, pk in REFERENCES]
            + [("not_null", f"{t}.{c}") for t, c in NOT_NULL_COLUMNS]
            + [("value_range", "review_score_1_5"), ("value_range", "delivery_days_0_100")]
            + [("unique_keys", f"{t}.{c}") for t, c in UNIQUE_KEYS]
            + [("date_range", "fact_orders.order_purchase_timestamp")]
            + [("views", c) for c in counts if c.startswith("vw_")])
