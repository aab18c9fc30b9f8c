"""Read the hub's Parquet tables from a data folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows made by the driver, such as names of files.

    They go to the JVM as an Arrow table; a plain list would start a Python worker in every executor core that reads them.
    """
    fields = to_arrow_schema(T._parse_datatype_string(schema))
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return spark.createDataFrame(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread CPU-heavy rows (whole documents or files) over every core.

    A scan gets one task per file split; a table written as one large row
    group yields a single split, and parsing its documents would then run in
    one task.  When the scan has fewer splits than the session has cores, the
    rows are hash-partitioned by ``key`` (unique per row, so no skew, and the
    same placement on a retry).  A scan over many files already has enough
    splits and is left as it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
