"""Raw extracts as headered CSV: written, read with fixed schemas, and brought in as Parquet.

Text may hold commas, quotes and line breaks, so a file is read as a whole by one
task.  Large tables should arrive as many files; ``import_extracts`` reads them once
and leaves Parquet, from which every job can start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import shared_dir, table_path
from vitrine.sources.raw import RAW_SCHEMAS

# CSV dialect that round-trips free text exactly: RFC 4180 quote doubling,
# no trimming of blanks, and multi-line records on read.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = CSV_OPTIONS | {"lineSep": "\n"}
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true"}


def csv_path(base: str, name: str) -> str:
    """Location of a raw table ``name`` under a folder of CSV extracts."""
    return f"{base.rstrip('/')}/{name}.csv"


def read_csv(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """One raw extract with its fixed schema; empty fields are NULL.

    A value that doesn't fit its type, or a header that doesn't fit the schema,
    stops the job.
    """
    return (spark.read.schema(RAW_SCHEMAS[name]).options(**CSV_READ_OPTIONS, mode="FAILFAST", enforceSchema="false")
            .csv(csv_path(csv_dir, name)))


def import_extracts(spark: SparkSession, csv_dir: str) -> str:
    """Copies all raw CSV extracts to Parquet in the shared folder; returns the folder, for use by any job."""
    folder = f"{shared_dir(spark)}/vitrine/extracts/{uuid.uuid4().hex}"
    for name in RAW_SCHEMAS:
        read_csv(spark, csv_dir, name).write.parquet(table_path(folder, name))
    return folder
