"""Intermediate tables in the shared storage folder.

A written table cuts lineage and survives the loss of executors: every executor and the driver can read it again.
Each call writes to a new folder, so runs never see each other's rows.
"""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.session import storage_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{storage_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and continue from the written rows.

    Spark deletes the shuffle files of an earlier step once the driver has collected its plan as garbage.  Left to itself
    that may take until the job's end, so it is asked for here, and a job of many steps needs the disk of one.
    """
    return _write(df, new_folder(df.sparkSession, name))


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``written``, for rows that only the steps inside the ``with`` block read; its end deletes the new folder."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    try:
        yield _write(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def row_key(*columns: str) -> Column:
    """A 64-bit number that tells rows apart by id and text, where ids may be missing or stand on several texts."""
    return F.xxhash64(*columns)
