"""Replica tables that grow by loads: a load writes only the key buckets it touches.

A table is dealt over a fixed number of buckets by its key.  A load joins its rows with the buckets that hold their keys,
writes these buckets anew and then a commit record: where each bucket now lies, and which files were loaded.  The record is
written last and as a whole, so a load that breaks off leaves the table as it was, its files not yet loaded.  Buckets of
earlier versions stay where they are and are shared between versions.

Every row tells which load, file and line set it last, and what that changed.  So the rows that a load wrote are also its
change feed.

Loads that wait together are done in one pass (``upsert_in_turn``).  Their buckets keep each row with the turns from which and
until which it holds, so every load is still a version of its own, and many loads cost no more than their rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradehub.sources.store import VersionedTable
from tradehub.sources.tables import small_table
from tradehub.specs import TableSpec

BUCKETS = 64
SET_BY = "struct<load: string, file: string, line_no: bigint, action: string, changed: array<string>>"
COMMIT_SCHEMA = "bucket int, load string, file string, turn int"


class KeyedTable:
    """One replica.  ``buckets`` is fixed when the table is made; later calls must name the same number."""

    def __init__(self, spark: SparkSession, spec: TableSpec, namespace: str, buckets: int = BUCKETS):
        self.spark, self.spec, self.buckets = spark, spec, buckets
        self.commits = VersionedTable(spark, f"keyed_{spec.name}/commits", namespace)
        self.data = f"{self.commits.path.removesuffix('/commits')}/data"
        self.schema = T.StructType([*spec.schema.fields, T.StructField("set_by", T._parse_datatype_string(SET_BY)),
                                    T.StructField("since", T.IntegerType()), T.StructField("until", T.IntegerType()),
                                    T.StructField("load", T.StringType()), T.StructField("bucket", T.IntegerType())])

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.spec.keys), F.lit(self.buckets)).cast("int")

    def _places(self) -> dict[int, str]:
        """The load that wrote each bucket's newest version."""
        if not self.commits.current():
            return {}
        return {r.bucket: r.load for r in self.commits.read().filter("bucket is not null").collect()}

    def _rows(self, places: Sequence[tuple[int, str]], holds: Column | None = None) -> DataFrame:
        """The rows of these buckets that still hold, or for which ``holds`` is true."""
        paths = [f"{self.data}/load={load}/bucket={bucket}" for bucket, load in places]
        rows = self.spark.read.schema(self.schema).option("basePath", self.data).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        return rows.filter(F.col("until").isNull() if holds is None else holds).drop("since", "until")

    def _commit(self, places: dict[int, str], load: str, files: Sequence[str]) -> None:
        rows = [(bucket, at, None, None) for bucket, at in places.items()] + [(None, load, file, turn) for turn, file in enumerate(files or [None], 1)]
        self.commits.write(small_table(self.spark, rows, COMMIT_SCHEMA).coalesce(1))

    def _write(self, rows: DataFrame, load: str) -> None:
        """Write whole buckets, each into one file for a table of ordinary size."""
        rows.repartition(self.buckets, "bucket").write.partitionBy("bucket").parquet(f"{self.data}/load={load}")

    def start(self, base: DataFrame) -> KeyedTable:
        """Take over ``base`` as the first version, unless there is one."""
        if not self.commits.current():
            load = uuid.uuid4().hex
            rows = base.select(*self.spec.column_names, F.lit(None).cast(SET_BY).alias("set_by"), self._bucket().alias("bucket"))
            self._write(rows, load)
            self._commit(dict.fromkeys(self._written(load), load), load, [])
        return self

    def _written(self, load: str) -> list[int]:
        """The buckets that a load wrote; none if it had no rows."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.data}/load={load}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return [int(name.removeprefix("bucket=")) for name in names if name.startswith("bucket=")]

    def loaded_files(self) -> set[str]:
        """The files of all loads so far."""
        if not self.commits.current():
            return set()
        rows = self._all_commits().filter("file is not null").select("file").distinct()
        return {r.file for r in rows.collect()}

    def _all_commits(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(*[self.commits.version_path(v) for v in self.commits.versions()])

    def upsert(self, source: DataFrame, files: Sequence[str]) -> None:
        """Load rows with the table's columns, ``file`` and ``line_no``: one row per key, and no null in a key.

        A known key's row is replaced in full, another is added.  ``files`` are remembered as loaded, rows or not.
        """
        names, keys, load = self.spec.column_names, list(self.spec.keys), uuid.uuid4().hex
        new = source.select(*keys, self._bucket().alias("bucket"), F.struct(*names).alias("new"), F.struct("file", "line_no").alias("at")).checkpoint()
        places = self._places()
        touched = sorted(r.bucket for r in new.select("bucket").distinct().collect())        # at most ``buckets`` numbers
        if touched:
            old = self._rows([(b, places[b]) for b in touched if b in places])
            old = old.select(*keys, F.col("bucket").alias("old_bucket"), F.struct(*names).alias("old"), F.col("set_by").alias("old_set_by"))
            both = old.join(new, keys, "full")
            row = F.coalesce("new", "old")
            set_by = self._set_by(load, F.col("old"), F.col("new"), F.col("at"))
            self._write(both.select(*[row[c].alias(c) for c in names], F.when(F.col("new").isNotNull(), set_by).otherwise(F.col("old_set_by")).alias("set_by"),
                                    F.coalesce("bucket", "old_bucket").alias("bucket")), load)
        self._commit(places | dict.fromkeys(touched, load), load, files)

    def _set_by(self, load: str, old: Column, new: Column, at: Column) -> Column:
        changed = F.filter(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in self.spec.column_names]), lambda c: c.isNotNull())
        action = F.when(old.isNull(), "INSERT").when(F.size(changed) > 0, "UPDATE").otherwise("SAME")
        return F.struct(F.lit(load).alias("load"), at["file"].alias("file"), at["line_no"].alias("line_no"), action.alias("action"),
                        F.when(action == "UPDATE", changed).otherwise(F.array().cast("array<string>")).alias("changed"))

    def upsert_in_turn(self, source: DataFrame, files: Sequence[str]) -> None:
        """One load per file, in the order of ``files``, each on top of the version that the one before it left.

        ``source`` is as for ``upsert``, but with one row per key and file.  All loads are written in one pass.
        """
        names, keys, load = self.spec.column_names, list(self.spec.keys), uuid.uuid4().hex
        turn = F.array_position(F.array(*map(F.lit, files)), F.col("file")).cast("int").alias("turn")
        new = source.select(*keys, self._bucket().alias("bucket"), F.struct(turn, F.struct(*names).alias("row"), F.struct("file", "line_no").alias("at")).alias("state"))
        new = new.groupBy(*keys, "bucket").agg(F.array_sort(F.collect_list("state")).alias("new")).checkpoint()
        places = self._places()
        touched = sorted(r.bucket for r in new.select("bucket").distinct().collect())        # at most ``buckets`` numbers
        if touched:
            states = T.ArrayType(T.StructType([T.StructField("turn", T.IntegerType()), T.StructField("row", self.spec.schema),
                                               T.StructField("at", T._parse_datatype_string("file string, line_no long"))]))
            first = F.struct(F.lit(0).alias("turn"), F.struct(*names).alias("row"), F.lit(None).alias("at"))
            old = self._rows([(b, places[b]) for b in touched if b in places]).select(
                *keys, F.col("bucket").alias("old_bucket"), F.array(first).cast(states).alias("old"), F.col("set_by").alias("old_set_by"))
            none = F.array().cast(states)
            both = old.join(new, keys, "full").select(F.coalesce("bucket", "old_bucket").alias("bucket"), "old_set_by",
                                                      F.concat(F.coalesce("old", none), F.coalesce(F.col("new").cast(states), none)).alias("states"))
            both = both.select("*", F.posexplode("states").alias("pos", "state"))
            before, after, row = F.get("states", F.col("pos") - 1)["row"], F.get("states", F.col("pos") + 1)["turn"], F.col("state.row")
            set_by = F.when(F.col("state.turn") > 0, self._set_by(load, before, row, F.col("state.at"))).otherwise(F.col("old_set_by"))
            self._write(both.select(*[row[c].alias(c) for c in names], set_by.alias("set_by"), F.col("state.turn").alias("since"), after.alias("until"), "bucket"), load)
        self._commit(places | dict.fromkeys(touched, load), load, files)

    def replace(self, rows: DataFrame, keep_rows: bool, files: Sequence[str]) -> None:
        """Load rows whatever their keys: beside the rows the table has, or in their place."""
        load = uuid.uuid4().hex
        new = rows.select(*self.spec.column_names, F.lit(None).cast(SET_BY).alias("set_by"), self._bucket().alias("bucket"))
        if keep_rows:
            new = new.unionByName(self._rows(sorted(self._places().items())).drop("load"))
        self._write(new, load)
        self._commit(dict.fromkeys(self._written(load), load), load, files)

    def read(self) -> DataFrame:
        return self.origins().select(*self.spec.column_names)

    def origins(self) -> DataFrame:
        """The newest version with ``set_by``, which is null for rows that no load set."""
        return self._rows(sorted(self._places().items())).drop("load", "bucket")

    def read_after(self, file: str) -> DataFrame:
        """The version that the load of ``file`` left."""
        for version in self.commits.versions():
            rows = self.commits.read(version).collect()        # a row for each bucket and each file of the load
            for load, turn in ((r.load, r.turn) for r in rows if r.file == file):
                until = F.col("until")
                then = (F.col("since").isNull() | (F.col("since") <= turn)) & (until.isNull() | (until > turn))
                places = sorted((r.bucket, r.load) for r in rows if r.bucket is not None)
                return self._rows(places, F.when(F.col("load") == load, then).otherwise(until.isNull())).select(*self.spec.column_names)
        raise KeyError(file)

    def changes(self) -> DataFrame:
        """Every load's rows as it set them, with ``set_by``."""
        loads = [r.load for r in self._all_commits().filter("file is not null").select("load").distinct().collect()] if self.commits.current() else []
        written = [(bucket, load) for load in loads for bucket in self._written(load)]
        return self._rows(written, F.col("set_by.load") == F.col("load")).drop("load", "bucket")
