"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

Documents with equal shingle sets form one class at once, so a text copied a million
times is compared once.  Classes whose sketches agree in a band become candidates.
Each band's members are first compared with the band's smallest id; only members that
this leaves apart are compared with each other, in blocks of bounded size, and never
if they are known to be connected.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vitrine.llm.common import exact_id, read_table, stored
from vitrine.llm.components import components
from vitrine.llm.shingles import fast_similarity_sketch, shingle_set, similar

#: 25 bands of 5 values miss a pair of similarity 0.85 with a probability of 4e-7.
BANDS, ROWS = 25, 5
SKETCH = BANDS * ROWS


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _describe(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Size, fingerprint and band keys of each document's shingle set."""
    for docs in batches:
        out = []
        for key, text in zip(docs["id"], docs["text"], strict=True):
            items = shingle_set(text, size)
            if len(items):
                bands = fast_similarity_sketch(items, SKETCH).reshape(BANDS, ROWS)
                keys = [_signed(xxh3_64_intdigest(band.tobytes(), seed=k)) for k, band in enumerate(bands)]
                out.append((key, len(items), _signed(xxh3_64_intdigest(items.tobytes())), keys))
            else:
                out.append((key, 0, None, None))
        yield pd.DataFrame(out, columns=["id", "n", "fingerprint", "bands"]).astype({"fingerprint": "Int64"})


def _sets(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    for docs in batches:
        items = [shingle_set(x, size) for x in docs["text"]]
        yield pd.DataFrame({"id": docs["id"], "items": [x.tobytes() for x in items],
                            "sketch": [fast_similarity_sketch(x, SKETCH).astype(np.uint16).tobytes() for x in items]})


def _verify(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        linked = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                  for x, y in zip(pairs["items_a"], pairs["items_b"], strict=True)]
        yield pairs.loc[linked, ["a", "b"]]


def _search_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the two parts of a block (or within it, if they are the same part).

    Members of one component are not compared again, and each link found joins two.
    Pairs whose sketches agree in far fewer values than their similarity demands,
    by more than four and a half standard deviations, are passed over.
    """
    sketches = np.stack([np.frombuffer(x, np.uint16) for x in block["sketch"]])
    share = percent / 100
    least = SKETCH * share - 4.5 * (SKETCH * share * (1 - share)) ** 0.5
    items = [np.frombuffer(x, np.uint64) for x in block["items"]]
    ids, side = block["id"].to_numpy(), block["part"].to_numpy()
    component = pd.factorize(block["component"])[0]
    same_part = side.min() == side.max()
    links = []
    for i in range(len(ids) - 1):
        others = np.arange(i + 1, len(ids))
        others = others[component[others] != component[i]]
        if not same_part:
            others = others[side[others] != side[i]]
        others = others[(sketches[others] == sketches[i]).sum(1) >= least]
        for j in others:
            if component[i] != component[j] and similar(items[i], items[j], percent):
                links.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 85, block: int = 400) -> DataFrame:
    """Component of every document: (id, n_shingles, component_id, kept).

    Documents are linked if their shingle sets share at least ``percent`` % of their
    union; ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the document that bears it.  Texts without words are linked with nothing.  A NULL id
    gets the component of its copies, if any.  Rows that share an id count as one document;
    of their different texts, one is compared with other documents.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = stored(rows.withColumn("id", exact_id("id")).mapInPandas(
        lambda b: _describe(b, shingle_words), "id string, n int, fingerprint long, bands array<long>")
        .withColumn("id", F.col("id").cast("long")), "sketches")
    classes = stored(described.where("n > 0").groupBy("fingerprint", "n").agg(F.min("id").alias("first")), "classes")
    chosen = classes.where("first IS NOT NULL").groupBy(F.col("first").alias("id")).agg(F.min("fingerprint").alias("fingerprint"))
    members = (described.join(chosen, ["id", "fingerprint"]).dropDuplicates(["id"])
               .select("id", F.explode("bands").alias("band")))
    # Bands with the same members would repeat the same comparisons, so one of them stands for all.
    bands = (members.groupBy("band").agg(F.count("*").alias("size"), F.min("id").alias("hub"),
                                         F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
             .where("size > 1").groupBy("size", "hub", "who").agg(F.min("band").alias("band")).drop("who"))
    members = stored(members.join(bands, "band"), "members")
    wanted = members.select("id").distinct().join(chosen, "id")
    texts = rows.join(wanted, "id").mapInPandas(
        lambda b: _sets(b, shingle_words), "id long, items binary, sketch binary")
    sets = stored(texts.dropDuplicates(["id"]), "sets")
    pairs = members.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    near_hub = stored(
        pairs.join(sets.select(F.col("id").alias("b"), F.col("items").alias("items_b")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("items").alias("items_a")), "a")
        .mapInPandas(lambda b: _verify(b, percent), "a long, b long"), "links")
    links = near_hub.union(_links_apart(members, sets, components(near_hub), percent, block))
    copies = described.join(classes, ["fingerprint", "n"]).where("id != first").select("id", "first")
    found = components(links.union(copies))
    return (described.join(classes, ["fingerprint", "n"], "left")
            .withColumn("node", F.coalesce("id", "first"))
            .join(found.select(F.col("id").alias("node"), "component"), "node", "left")
            .withColumn("component_id", F.coalesce("component", "node"))
            .select("id", F.col("n").cast("long").alias("n_shingles"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def _links_apart(members: DataFrame, sets: DataFrame, known: DataFrame, percent: int, block: int) -> DataFrame:
    """Links among band members that the comparison with the band's hub left in different components."""
    placed = (members.where("size > 2 AND id != hub").join(known, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    apart = (placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
             .where("x != y").select("band", F.ceil(F.col("n") / block).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = (placed.join(apart, "band").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "component", "band", "part", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high")))
    return stored(blocks.join(sets, "id").groupBy("band", "low", "high")
                  .applyInPandas(lambda b: _search_block(b, percent), "a long, b long"), "links")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85 of five-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")
