"""What the corpus operators share: words, keyed folds and written intermediate tables."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import shared_dir, table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def split_words(text: str | None) -> list[bytes]:
    """Words as UTF-8 bytes: maximal runs without a space or one of the control characters 9 to 13."""
    return encode(text).split()


def exact_id(key: str) -> Column:
    """A whole-number key as text, for pandas: beside a missing one it would turn into a float and change beyond 2**53."""
    return F.col(key).cast("long").cast("string")


def fold(id_column: str, folds: int) -> Column:
    """Stable fold number of a row, from the CRC-32 of its id's decimal text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def common_words(docs: DataFrame, text: str, split: Callable[[str | None], list[bytes]], sample: int = 2000, most: int = 100_000) -> DataFrame:
    """The words found oftenest in ``sample`` documents, at most ``most``, in one partition: (word, n).

    Tasks that would all work out the same words can start with these; they must not
    influence a result.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for rows in batches:
            for value in rows["text"]:
                found.update(split(value))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counts = docs.select(F.col(text).alias("text")).limit(sample).mapInPandas(count, "word binary, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)


def few(df: DataFrame, most: int) -> DataFrame:
    """A written table, marked to be broadcast if it has at most ``most`` rows; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= most else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts lineage: later jobs read the files, and a lost executor costs no
    recomputation.  The files stay, since the returned DataFrame reads them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
