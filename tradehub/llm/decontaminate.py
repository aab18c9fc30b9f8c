"""Benchmark decontamination: test items that occur inside documents, however long those are.

An item is short and a document may be long, so their similarity as sets says little; what counts is how much
of the item the document contains.  Items are partitioned by size, and each partition's items keep as many of their
smallest shingle hashes as it takes to be found at the wanted containment.  A document that has one of these
hashes is a candidate, and the exact share of the item's shingles that it holds decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradehub.llm.tables import row_key, written
from tradehub.sources.tables import table

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
MISS_CHANCE = 1e-6


def word_codes(text: Column) -> Column:
    """A hash per word in text order; words are split at ASCII white space and lower-cased."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\x0c\r"))
    return F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))


def shingle_rows(rows: DataFrame, key: str) -> DataFrame:
    """(key, words, shingle): a row for each run of SHINGLE_WORDS words; shorter texts give one for all their words."""
    coded = (rows.where(F.length(F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))) > 0)
             .select(key, F.explode(F.array(word_codes(F.col("text")))).alias("codes")))
    count = F.greatest(F.size("codes") - (SHINGLE_WORDS - 1), F.lit(1))
    runs = F.arrays_zip(*[F.slice("codes", i + 1, count).alias(f"w{i}") for i in range(SHINGLE_WORDS)])
    return (coded.select(key, F.size("codes").alias("words"), F.explode(runs).alias("run"))
            .select(key, "words", F.xxhash64("run").alias("shingle")))


def item_sketches(items: DataFrame, containment: float) -> tuple[DataFrame, DataFrame]:
    """All distinct shingles of the items with the item's size, and the smallest of them by size partition.

    A document holding the share c of an item lacks its k smallest hashes with chance (1 - c)**k, so k follows from
    MISS_CHANCE.  Partition p has the items of 2**p to 2**(p+1) - 1 shingles; small ones keep all they have.
    """
    size = F.count("*").over(Window.partitionBy("item_id"))
    shingles = written(shingle_rows(items, "item_id").select("item_id", "shingle").distinct()
                       .withColumn("size", size).withColumn("partition", F.floor(F.log2("size")).cast("int")), "item-shingles")
    kept = math.ceil(math.log(MISS_CHANCE) / math.log(max(1 - containment, 1e-9)))
    order = Window.partitionBy("partition", "item_id").orderBy("shingle")
    sketches = shingles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
    return shingles, written(sketches.select("item_id", "shingle", "partition"), "item-sketches")


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) of every item of which a document holds at least the given share.

    Items and documents with null or blank text match nothing.  An item of fewer than SHINGLE_WORDS words is only found
    as the whole text of a document.  Rows with the same doc_id count as one document; rows without an id are left out.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    shingles, sketches = item_sketches(items.where("item_id is not null").select("item_id", "text"), containment)
    # A document with fewer words than the needed share of a partition's smallest item can't hold any of its items.
    enough = F.col("words") >= containment * F.pow(F.lit(2.0), F.col("partition"))
    candidates = written(shingle_rows(docs, "doc_id").join(sketches, "shingle").where(enough)
                         .select("doc_id", "item_id").distinct(), "leak-candidates")
    suspects = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    shared = (shingle_rows(suspects, "doc_id").join(shingles, "shingle")
              .groupBy("doc_id", "item_id", "size", "shingle").agg(F.lit(1).alias("once"))
              .groupBy("doc_id", "item_id", "size").agg(F.count("*").alias("common")))
    return (shared.join(candidates, ["doc_id", "item_id"], "left_semi")
            .select("doc_id", "item_id", (F.col("common") / F.col("size")).alias("containment"))
            .where(F.col("containment") >= containment))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain none of the items, whether documents and items have ids or not."""
    key = row_key("doc_id", "text")
    found = contained_items(docs.select(key.alias("doc_id"), "text"), items.select(row_key("item_id", "text").alias("item_id"), "text"))
    holders = found.select(F.col("doc_id").alias("key")).distinct()
    return docs.join(holders, key == holders["key"], "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
