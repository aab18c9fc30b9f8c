"""Extract and document files read straight from storage.

``read_csv_as`` is the scan for large CSV extracts: Spark splits each file
across tasks, and every line is split and typed by the same rules as extracts
held in a table column (``csv_text``).  Plain and gzip files are read alike;
gzip files are not splittable, so they get one task each.

``read_documents`` lands whole XML files, one row per file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradehub.sources import csv_text
from tradehub.sources.tables import small_table
from tradehub.specs import TableSpec


def expand(spark: SparkSession, path: str) -> list[str]:
    """The files of a path, in order of their names: itself, or all files of a folder and its subfolders.

    Names that start with a dot or an underscore are left out, as in any Spark scan.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(p).isDirectory():
        return [path]
    found = []
    for status in fs.listStatus(p):
        inner = status.getPath()
        if inner.getName()[0] not in "._":
            found += expand(spark, inner.toString()) if status.isDirectory() else [inner.toString()]
    return sorted(found)


def numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of text files: ``file_pos`` (place in ``paths``, from 1), ``line_no`` (from 0) and ``line``.

    A large file is read in several splits.  Each split numbers its own lines; the numbers of lines in the splits before
    it are added, so only one row per split is sorted.
    """
    files = small_table(spark, [(_qualified(spark, p), i) for i, p in enumerate(paths, 1)], "path string, file_pos int")
    lines = spark.read.text(list(paths), lineSep="\n").select(
        F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "split").agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        "path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(splits, ["path", "split"]).join(files, "path").select("file_pos", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def read_csv_as(spark: SparkSession, paths: Sequence[str], spec: TableSpec) -> DataFrame:
    """Typed data lines of CSV files: ``file_pos``, ``line_no`` (1 after the header), the spec's columns and ``rejected``."""
    line = F.regexp_replace("line", "\r$", "")
    # As for extracts held as text, the fields come out of a generator, so filters on them don't split the line again.
    rows = numbered_lines(spark, paths).filter(F.col("line_no") > 0).select(
        "file_pos", "line_no", F.explode(F.array(F.struct(line.alias("line"), csv_text.split_fields(line).alias("fields")))).alias("l"))
    rows = rows.filter(F.col("l.line") != "").select("file_pos", "line_no", "l.fields", F.array_size("l.fields").cast("int").alias("field_count"))
    return csv_text.typed(rows, spec, keep=["file_pos", "line_no"])


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _qualified(spark: SparkSession, path: str) -> str:
    """The path as Spark reports it for each row: absolute, with its scheme and one slash after it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:/", fs.makeQualified(p).toUri().toString())


def read_documents(spark: SparkSession, paths: Sequence[str], doc_type: str) -> DataFrame:
    """One row per XML file: ``file_name``, ``file_path``, ``doc_type`` and the whole text in ``xml``."""
    return (spark.read.text(list(paths), wholetext=True)
            .select(F.col("_metadata.file_name").alias("file_name"), F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("file_path"),
                    F.lit(doc_type).alias("doc_type"), F.col("value").alias("xml")))
