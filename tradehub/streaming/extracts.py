"""Streaming replication: apply each landed extract and key snapshot once, as manifests are complete.

A replica is kept as what the files changed: of every key the line that comes last in manifest order, and the keys that
all snapshots hold.  Neither depends on when a file arrives or with which others, so a replica ends as if all
files had been applied at once.

One commit record names the changed lines, the keys and the applied files that belong together.  It is written last.  A run
that breaks off before it leaves data that nobody reads, and the next run applies the same files again.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.operators import sync
from tradehub.plans import replication as rep
from tradehub.session import apply_conf, materialize
from tradehub.sources.store import BatchLog, VersionedTable, namespace_for
from tradehub.sources.tables import small_table, table
from tradehub.specs import REPLICAS
from tradehub.streaming.source import arriving_files

FILE_SCHEMA = "file_id bigint, file_name string, kind string, content string, batch bigint"
COMMIT_SCHEMA = "replica string, part string, place string"
LISTINGS = ("CONTROL", "MANIFEST")

# Files per micro-batch: enough that a backlog of many small files does not become as many
# batches, few enough that a failed batch is cheap to redo.
FILES_PER_TRIGGER = 1000

# Changed lines lie in one folder per commit; with this many a replica's next commit merges them into one.
FOLDERS_PER_REPLICA = 32


class Replicator:
    def __init__(self, spark: SparkSession, data_dir: str, namespace: str):
        self.spark = spark
        self.data_dir = data_dir
        self.listings = BatchLog(spark, "landed_listings", namespace)
        self.landed = BatchLog(spark, "landed_extracts", namespace)
        self.commits = VersionedTable(spark, "replication/commits", namespace)
        self.data = f"{self.commits.path.removesuffix('/commits')}/data"

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the files of a micro-batch: the short listings apart from the extracts and snapshots."""
        files = batch.select("file_id", "file_name", "kind", "content", F.lit(batch_id).cast("long").alias("batch"))
        is_listing = F.coalesce(F.col("kind").isin(*LISTINGS), F.lit(False))
        self.landed.write(files.filter(~is_listing), batch_id)
        self.listings.write(files.filter(is_listing), batch_id)

    def entries(self) -> DataFrame:
        """Every entry of the landed manifests with its replica and mode."""
        return rep.routed_from(self.listings.read(FILE_SCHEMA))

    def routed(self) -> DataFrame:
        return self.entries().filter(F.col("mode").isNotNull() & F.col("replica").isin(*REPLICAS))

    def places(self) -> dict[tuple[str, str], list[str]]:
        """The folders of each replica's changed lines and kept keys, as last committed."""
        places = defaultdict(list)
        if self.commits.current():
            for row in self.commits.read().filter("replica is not null").collect():
                places[row.replica, row.part].append(row.place)
        return places

    def applied_files(self) -> DataFrame:
        """Names of the files of all commits."""
        paths = [self.commits.version_path(version) for version in self.commits.versions()]
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(*paths) if paths else small_table(self.spark, [], COMMIT_SCHEMA)
        return commits.filter("replica is null").select(F.col("place").alias("file_name"))

    def applied(self) -> list[str]:
        """The manifests of which every routed file is applied."""
        routed = self.routed().join(self.applied_files().withColumn("done", F.lit(True)), "file_name", "left")
        whole = routed.groupBy("manifest").agg(F.count_if(F.col("done").isNull()).alias("open")).filter("open = 0")
        return sorted(row.manifest for row in whole.collect())

    def ready(self, wait: bool) -> DataFrame:
        """Landed files not applied yet, each where it was listed last.

        With ``wait``, files of a manifest that names a file still to come are held back.  Of all files ever landed only the
        names are read here.
        """
        landed = self.landed.read(FILE_SCHEMA).groupBy("file_name").agg(F.min("batch").alias("batch"))
        listed = self.routed().join(landed, "file_name", "left")
        if wait:
            listed = listed.join(listed.filter("batch is null").select("manifest").distinct(), "manifest", "left_anti")
        return (listed.filter("batch is not null").join(self.applied_files(), "file_name", "left_anti")
                .groupBy("file_name", "replica", "mode", "batch").agg(F.max(F.struct("manifest", "position")).alias("at"))
                .select("file_name", "replica", "mode", "batch", "at.*"))

    def apply_ready(self, wait: bool = True) -> None:
        """Apply all files that are ready and commit them as one."""
        ready = materialize(self.ready(wait))
        work = ready.select("replica", "mode", "batch").distinct().collect()
        if not work:
            return
        files = (self.landed.read(FILE_SCHEMA, {row.batch for row in work})
                 .join(ready.select("file_name", "batch").distinct(), ["file_name", "batch"], "left_semi"))
        places = self.places()
        for name, mode in sorted({(row.replica, row.mode) for row in work}):
            routed = rep.routed_files(files, name, mode, ready)
            if mode == "EXTRACT":
                self._add_lines(name, rep.latest_lines(routed, REPLICAS[name]), places)
            else:
                self._keep_keys(name, rep.common_keys(routed, REPLICAS[name]), places)
        parts = [(name, part, place) for (name, part), folders in places.items() for place in folders]
        done = ready.select(F.lit(None).cast("string").alias("replica"), F.lit("file").alias("part"), F.col("file_name").alias("place")).distinct()
        self.commits.write(small_table(self.spark, parts, COMMIT_SCHEMA).unionByName(done).coalesce(1))

    def _write(self, rows: DataFrame) -> str:
        place = f"{self.data}/{uuid.uuid4().hex}"
        rows.write.parquet(place)
        return place

    def _latest(self, name: str, lines: DataFrame) -> DataFrame:
        return sync.latest_per_key(lines, REPLICAS[name].keys, rep.MANIFEST_ORDER, lines.columns)

    def _add_lines(self, name: str, lines: DataFrame, places: dict[tuple[str, str], list[str]]) -> None:
        folders = places[name, "lines"]
        if len(folders) >= FOLDERS_PER_REPLICA:
            lines = self._latest(name, self.spark.read.parquet(*folders).unionByName(lines))
            folders = []
        places[name, "lines"] = [*folders, self._write(lines)]

    def _keep_keys(self, name: str, keys: DataFrame | None, places: dict[tuple[str, str], list[str]]) -> None:
        if keys is None:    # an empty snapshot deletes nothing
            return
        kept = places[name, "keys"]
        if kept:
            keys = keys.join(self.spark.read.parquet(*kept), list(REPLICAS[name].keys), "left_semi")
        places[name, "keys"] = [self._write(keys)]

    def base(self, name: str) -> DataFrame:
        return table(self.spark, self.data_dir, name).select(*REPLICAS[name].column_names)

    def changed(self, name: str) -> DataFrame:
        """The replica's rows that extracts set, those deleted since included."""
        folders = self.places()[name, "lines"]
        return self._latest(name, self.spark.read.parquet(*folders)).select(*REPLICAS[name].column_names) if folders else self.base(name).limit(0)

    def current(self, name: str) -> DataFrame:
        """The replica as last committed."""
        keys = list(REPLICAS[name].keys)
        rows, kept = sync.upsert(self.base(name), self.changed(name), keys), self.places()[name, "keys"]
        return rows.join(self.spark.read.parquet(*kept), keys, "left_semi") if kept else rows

    def report(self) -> DataFrame:
        """Same rows as the batch job: per replica before/upserted/deleted/after, plus unrouted files."""
        entries = materialize(self.entries())
        out = rep.unrouted(entries)
        for name in rep.replicas_in_manifests(entries):
            base, changed = self.base(name), self.changed(name)
            out = out.unionByName(rep.stats_after(name, base, changed, sync.upsert(base, changed, REPLICAS[name].keys), self.current(name)))
        return out


def run(spark: SparkSession, data_dir: str, source_dir: str | None = None,
        file_glob: str = "replica_files.parquet", max_files_per_trigger: int = FILES_PER_TRIGGER) -> Replicator:
    """Take in every file that has arrived, apply the complete manifests and stop."""
    apply_conf(spark)
    src = source_dir or data_dir
    r = Replicator(spark, data_dir, namespace_for(src + "#" + file_glob))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        r.land(batch, batch_id)
        r.apply_ready()

    q = (arriving_files(spark, src, file_glob, max_files_per_trigger)
         .writeStream.foreachBatch(on_batch).option("checkpointLocation", r.landed.checkpoint_location())
         .trigger(availableNow=True).start())
    q.awaitTermination()
    r.apply_ready()
    return r


def stream_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply extract and key files as a stream, each once across restarts; same report as the batch job.

    The table is all there is, so a manifest that names a file which isn't in it is applied without that file.
    """
    r = run(spark, data_dir)
    r.apply_ready(wait=False)
    return r.report()
