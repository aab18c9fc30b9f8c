"""Streaming intake: land each arriving document exactly once, quarantining bad ones.

The raw-document table is read as a file stream; each micro-batch is judged
(well-formed, right root) and written to a batch log keyed by batch id, with
quarantined documents written apart.  The checkpoint records consumed files,
so a restart neither loses nor repeats a document, and a replayed batch is
skipped by the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.operators import shred
from tradehub.session import apply_conf
from tradehub.sources.store import BatchLog, namespace_for
from tradehub.streaming.source import arriving_files

STAGED_SCHEMA = ("doc_id bigint, doc_type string, file_name string, created_at timestamp_ntz, parsed boolean, "
                 "state string, error_message string")
QUARANTINE_SCHEMA = ("doc_id bigint, doc_type string, file_name string, created_at timestamp_ntz, xml string, "
                     "error_message string")

# Files per micro-batch: enough that a backlog of many small files does not become as many
# batches, few enough that a failed batch is cheap to redo.
FILES_PER_TRIGGER = 1000


def stage(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staging rows, quarantined documents) of one batch of raw documents."""
    c = shred.check_documents(batch)
    staged = c.select("doc_id", "doc_type", "file_name", "created_at", F.col("ok").alias("parsed"),
                      F.when(F.col("ok"), F.lit("N")).otherwise(F.lit("E")).alias("state"), "error_message")
    quarantined = c.filter(~F.col("ok")).select("doc_id", "doc_type", "file_name", "created_at", "xml",
                                                "error_message")
    return staged, quarantined


def run(spark: SparkSession, source_dir: str, file_glob: str = "edi_documents.parquet", namespace: str | None = None,
        max_files_per_trigger: int = FILES_PER_TRIGGER) -> tuple[BatchLog, BatchLog]:
    """Process every document that has arrived (available-now trigger) and stop."""
    apply_conf(spark)
    ns = namespace or namespace_for(source_dir + "#" + file_glob)
    staging = BatchLog(spark, "document_staging", ns)
    quarantine = BatchLog(spark, "document_quarantine", ns)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the same batch: keep it for the batch's lifetime only, in parts that do not depend on how the
        # arriving files are cut.
        batch = batch.repartition("doc_id", "file_name").persist()
        try:
            staged, quarantined = stage(batch)
            quarantine.write(quarantined, batch_id)
            staging.write(staged, batch_id)
        finally:
            batch.unpersist()

    arriving = arriving_files(spark, source_dir, file_glob, max_files_per_trigger)
    q = (arriving
         .writeStream.foreachBatch(on_batch).option("checkpointLocation", staging.checkpoint_location())
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return staging, quarantine


def staged_documents(staging: BatchLog) -> DataFrame:
    """One staging row per document id over all batches."""
    rows = staging.read(STAGED_SCHEMA)
    return rows.groupBy("doc_id").agg(F.first(F.struct(*[c for c in rows.columns if c != "doc_id"])).alias("r")) \
        .select("doc_id", "r.*")


def stream_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the document table as a stream, exactly once across restarts; one staging row per document."""
    staging, _ = run(spark, data_dir)
    return staged_documents(staging)
