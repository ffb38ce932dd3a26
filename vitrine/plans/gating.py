"""Writing tables whose rejected rows are kept aside with the rule they break.

A labelled DataFrame carries a ``quarantine_rule`` column (NULL = passes).  It
is written once, partitioned by ``gate`` ('pass' / 'quarantine'), so the split
costs a single pass and readers of the clean table prune the quarantine
partition away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.store import observe_write

RULE = "quarantine_rule"


def write_gated(labelled: DataFrame, path: str, metrics: dict | None = None) -> dict:
    out = labelled.withColumn(
        "gate", F.when(F.col(RULE).isNull(), "pass").otherwise("quarantine"))
    base = {
        "row_count": F.count_if(F.col(RULE).isNull()),
        "quarantined_count": F.count_if(F.col(RULE).isNotNull()),
    }
    base.update(metrics or {})
    found = observe_write(out, path, base, partition_by=["gate"])
    if not found["row_count"] and not found["quarantined_count"]:
        # Without partitions there is no file, and so no schema, to read back.
        observe_write(out.limit(0), path, mode="append")
    return found


def gated_schema(labelled: DataFrame) -> T.StructType:
    """Schema of a gated table on disk (so an empty table still reads)."""
    return T.StructType(list(labelled.schema.fields) + [T.StructField("gate", T.StringType())])


def read_passed(spark, path: str, schema: T.StructType,
                columns: list[str] | tuple[str, ...]) -> DataFrame:
    return (spark.read.schema(schema).parquet(path)
            .where(F.col("gate") == "pass").select(*columns))
