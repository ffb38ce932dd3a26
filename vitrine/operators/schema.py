"""Bringing drifted extracts to one fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, schema: str, renamed: dict[str, str] | None = None) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, matched by name.

    ``renamed`` maps names that an extract may use to the schema's own.  Surplus
    columns are dropped and absent ones are NULL.  Two columns that claim the same
    name are an error, since either could be the right one.
    """
    found: dict[str, str] = {}
    for column in df.columns:
        name = (renamed or {}).get(column, column)
        if name in found:
            raise ValueError(f"columns {found[name]!r} and {column!r} both stand for {name!r}")
        found[name] = column
    return df.select(*[
        (F.col(f"`{found[f.name]}`") if f.name in found else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in StructType.fromDDL(schema)])
