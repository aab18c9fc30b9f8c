"""Tables of a data folder as streams of their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def arriving_files(spark: SparkSession, source_dir: str, file_glob: str, max_files_per_trigger: int) -> DataFrame:
    """The rows of the Parquet files that match ``file_glob``, as the files arrive.

    A table stored as a folder of part files is the stream's folder; single files are picked from theirs by name.
    """
    whole = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{file_glob}")
    fs = whole.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = (spark.readStream.schema(spark.read.parquet(whole.toString()).schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if fs.exists(whole) and fs.getFileStatus(whole).isDirectory():
        return reader.parquet(whole.toString())
    return reader.option("pathGlobFilter", file_glob).parquet(source_dir)
