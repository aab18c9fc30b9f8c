"""From raw documents to packed training sequences, in stages that each write what they keep.

Every stage takes (spark, docs, data_dir) and returns the documents that stay, with the columns it was given; the last
returns the packing.  ``run`` writes each stage's result to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.llm import decontaminate, line_dedup, near_dup, packing, quality
from tradehub.llm.tables import written
from tradehub.llm.tokenizer import tokenizer_file
from tradehub.sources.tables import table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts: neither toxic nor junk."""
    return quality.fitted_grades(docs, table(spark, data_dir, "labels")).where(F.col("accepted")).select(docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those that have no other lines go."""
    return line_dedup.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_dup.one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_items(docs, table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of fixed length."""
    return packing.pack(docs, tokenizer_file(packing.TOKENIZER))


STAGES = [("quality classifier", good_documents), ("line dedup", unique_lines), ("n-gram jaccard join", distinct_documents),
          ("benchmark decontamination", clean_of_benchmarks), ("best-fit packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
