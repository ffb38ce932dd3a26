"""Corpus preparation: from raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame.  ``run`` writes each
stage's result to the shared folder and reads it back for the next, so a lost executor
or a failed stage repeats no earlier one.  All stages but the last keep the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read_table, stored
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.packing import pack, read_tokenizer, tokenize
from vitrine.llm.quality_classifier import GOOD, quality_score, train
from vitrine.llm.quality_rules import judge_documents
from vitrine.llm.substring_dedup import remove_repeats


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that break the base rules or are outliers of their language and source."""
    return judge_documents(docs, name="__quality").where("__quality.kept").drop("__quality")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that the classifier marks as bad.

    Learns from the labelled raw documents, since earlier stages leave few bad examples.
    """
    score = quality_score(train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), F.lit(True)))
    return docs.where(score(F.col("text")) >= GOOD)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, linked from a similarity of 0.8 on: one with the smallest id.

    Rows without an id come last, and a written row key decides among equal ids.  Texts
    without words are only repeated by rows with the same id.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    found = near_duplicates(rows, key="__row", percent=80).withColumnRenamed("id", "__row")
    wordless = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    groups = stored(found.join(rows.select("__row", "doc_id"), "__row").select(
        "__row", "doc_id", wordless.alias("wordless"), F.when(wordless, F.col("doc_id")).otherwise(F.col("component_id")).alias("group")), "groups")
    first = (groups.groupBy("wordless", "group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("wordless", "group", F.col("first.__row").alias("first")))
    rest = groups.join(first, ["wordless", "group"]).where("__row != first").select("__row")
    return rows.join(rest, "__row", "left_anti").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 20 words or more that occur in an earlier document.

    A document of which nothing remains stays with an empty text.
    """
    _, changed = remove_repeats(docs)
    checked = docs.withColumn("__check", F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(-1)))
    changed = changed.select(F.col("id").alias("doc_id"), F.col("check").alias("__check"), F.col("rest").alias("__rest"))
    text = F.coalesce("__rest", "text")
    new = {"text": text, "n_chars": F.when(F.col("__rest").isNull(), F.col("n_chars")).otherwise(F.length("__rest"))}
    return checked.join(changed, ["doc_id", "__check"], "left").select(
        *[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return pack(stored(tokenize(docs, read_tokenizer()), "pieces"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicate_groups),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
