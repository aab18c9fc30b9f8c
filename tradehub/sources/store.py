"""Versioned Parquet tables in the shared storage folder.

A table is a folder of versions ``v=000001``, ``v=000002``...  A job writes a
complete new version next to the old ones; Spark's committer writes
``_SUCCESS`` last, and readers only ever open the highest version that has
it.  So a failed or partial write is never visible, the previous version
stays readable, and nothing is overwritten while it may be read.  One writer
per table is assumed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tradehub.session import storage_root

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, name: str, namespace: str = "default"):
        self.spark = spark
        self.path = f"{storage_root(spark)}/tables/{namespace}/{name}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _begun(self) -> dict[int, bool]:
        """Every version that a write began, and whether it was published."""
        jvm, p, fs = self._fs()
        if not fs.exists(p):
            return {}
        folders = [st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith(_PREFIX)]
        return {int(f.getName()[len(_PREFIX):]): fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")) for f in folders}

    def versions(self) -> list[int]:
        """Published versions, oldest first."""
        return sorted(version for version, published in self._begun().items() if published)

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:06d}"

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Write ``df`` as the next version and return its number; a write that broke off keeps its own."""
        nxt = max(self._begun(), default=0) + 1
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(self.version_path(nxt))
        return nxt

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no published version of {self.path}")
        return self.spark.read.parquet(self.version_path(v))


def namespace_for(data_dir: str) -> str:
    """Separate store namespace per input folder, so runs over different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def publish(spark: SparkSession, name: str, df: DataFrame, data_dir: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new version of ``name`` and return the published version.

    ``partition_by`` gives each combination of these columns a folder of its own.
    """
    t = VersionedTable(spark, name, namespace_for(data_dir))
    version = t.write(df, partition_by)
    return spark.read.schema(df.schema).parquet(t.version_path(version)) if partition_by else t.read(version)


class BatchLog:
    """Per-micro-batch outputs of a stream, written exactly once per batch id.

    Batch ``n`` is written to ``batch=n/attempt=<uuid>``; a replayed batch whose
    earlier attempt already succeeded is skipped, and readers take the first
    successful attempt of every batch.  Nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, name: str, namespace: str):
        self.spark = spark
        self.path = f"{storage_root(spark)}/streams/{namespace}/{name}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def attempts(self) -> dict[int, str]:
        """batch id -> path of its first successful attempt."""
        jvm, p, fs = self._fs()
        out: dict[int, str] = {}
        if not fs.exists(p):
            return out
        for b in fs.listStatus(p):
            name = b.getPath().getName()
            if not name.startswith("batch="):
                continue
            ok = sorted(a.getPath().toString() for a in fs.listStatus(b.getPath())
                        if fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
            if ok:
                out[int(name[len("batch="):])] = ok[0]
        return out

    def write(self, df: DataFrame, batch_id: int) -> None:
        if batch_id in self.attempts():
            return
        import uuid
        df.write.parquet(f"{self.path}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    def read(self, schema, batches: set[int] | None = None) -> DataFrame:
        """The rows of all batches, or of those named."""
        paths = [p for batch, p in sorted(self.attempts().items()) if batches is None or batch in batches]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def checkpoint_location(self) -> str:
        return f"{self.path}/_checkpoint"
