"""vitrine: Spark jobs for a marketplace order-analytics warehouse.

The library loads raw marketplace extracts (orders, lines, payments, reviews,
customers, sellers, products, geolocation, state facts, indicator payloads and
holidays) into a gated star schema, derives calendar and economic dimensions,
measures delivery and sales performance, tests calendar effects on daily order
volume, profiles raw data and validates the published warehouse.

Every operator takes and returns lazy DataFrames; only sinks (warehouse
publishing, CSV export, streaming) trigger Spark actions.
"""

__version__ = "0.1.0"
