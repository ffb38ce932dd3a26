"""Raw marketplace extracts, read with fixed schemas.

Raw timestamps land as text (``yyyy-MM-dd HH:mm:ss``, no zone) and are parsed
by the cleaning operators, so the scan itself never fails on dirty values.
Reading with a declared schema (instead of inferring one) keeps the plan
stable, lets Catalyst prune columns and push filters into the Parquet scan,
and makes a changed upstream type fail loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import table_path

RAW_SCHEMAS: dict[str, str] = {
    "shop_orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp STRING, order_approved_at STRING, "
        "order_delivered_carrier_date STRING, order_delivered_customer_date STRING, "
        "order_estimated_delivery_date STRING"
    ),
    "order_lines": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date STRING, price DOUBLE, freight_value DOUBLE"
    ),
    "order_payments": (
        "order_id STRING, payment_sequential INT, payment_type STRING, "
        "payment_installments INT, payment_value DOUBLE"
    ),
    "order_reviews": (
        "review_id STRING, order_id STRING, review_score INT, review_comment_title STRING, "
        "review_comment_message STRING, review_creation_date STRING, "
        "review_answer_timestamp STRING"
    ),
    "shoppers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix INT, "
        "customer_city STRING, customer_state STRING"
    ),
    "merchants": (
        "seller_id STRING, seller_zip_code_prefix INT, seller_city STRING, seller_state STRING"
    ),
    "catalog_products": (
        "product_id STRING, product_category_name STRING, product_name_lenght DOUBLE, "
        "product_description_lenght DOUBLE, product_photos_qty DOUBLE, product_weight_g DOUBLE, "
        "product_length_cm DOUBLE, product_height_cm DOUBLE, product_width_cm DOUBLE"
    ),
    "category_names": "product_category_name STRING, product_category_name_english STRING",
    "zip_geo": (
        "geolocation_zip_code_prefix INT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
        "geolocation_city STRING, geolocation_state STRING"
    ),
    "state_facts": (
        "state_code STRING, state_name STRING, region STRING, population_2017 BIGINT, "
        "gdp_per_capita_2017 DOUBLE, internet_penetration_pct DOUBLE, "
        "higher_education_pct DOUBLE, urbanization_rate DOUBLE, area_km2 DOUBLE"
    ),
    "series_payloads": "series STRING, payload STRING",
    "holiday_dates": "date DATE, holiday_name STRING",
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw extract as landed, with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_raw_ordered(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw extract with its stored row order captured at the scan.

    Adds ``_file`` and ``_row`` (the Parquet file path and the row's position in
    it), so "first row" rules can be decided by data, not by the order in which
    tasks happen to run.
    """
    df = read_raw(spark, source_dir, name)
    return df.select(
        "*",
        df["_metadata.file_path"].alias("_file"),
        df["_metadata.row_index"].alias("_row"),
    )


class ExtractTables:
    """Raw extracts given as DataFrames by table name, for loads that don't start from a folder.

    ``order_reviews`` has the columns ``_file`` and ``_row`` of ``read_raw_ordered``.
    """

    def __init__(self, **tables: DataFrame):
        self.tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.tables[name]
        raise AttributeError(name)

    def ordered(self, name: str) -> DataFrame:
        return self.tables[name]


class RawTables:
    """Lazy access to the raw extracts under one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def ordered(self, name: str) -> DataFrame:
        return read_raw_ordered(self.spark, self.source_dir, name)
