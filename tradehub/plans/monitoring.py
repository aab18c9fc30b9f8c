"""Operational reports over the landed documents: repeated landings and backlog per partner.

Both are single passes over ``edi_documents`` with partial (map-side)
aggregation, so a partner or a file that accounts for a large share of the
documents never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.operators import shred
from tradehub.plans.common import DEFAULT_AS_OF, age_days, raw_documents

# Where each document type names its trading partner.
PARTNER_PATHS = {t: fields["partner"] for t, fields in shred.HEADER_KEY_PATHS.items()}


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document whose file was landed more than once with the same payload.

    One row per landed copy: the copy's id, the file name, the payload's MD5,
    how many copies share both, the first copy's id and whether this is it,
    and the first and last landing times.  The groups are counted with
    partial aggregation and joined back, so a file landed very many times
    costs one row per partition before the shuffle.
    """
    docs = raw_documents(spark, data_dir).select("doc_id", "file_name", "created_at",
                                                 F.md5(F.col("xml")).alias("payload_md5"))
    groups = (docs.groupBy("file_name", "payload_md5")
              .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc_id"),
                   F.min("created_at").alias("first_landed"), F.max("created_at").alias("last_landed"))
              .filter(F.col("copies") > 1))
    return docs.join(groups, ["file_name", "payload_md5"]).select(
        "doc_id", "file_name", "payload_md5", "copies", "first_doc_id",
        (F.col("doc_id") == F.col("first_doc_id")).alias("is_first"), "first_landed", "last_landed")


# Files landed twice, stated in SQL over edi_documents, for the tests.
DUPLICATE_LANDINGS_SQL = """
WITH d AS (SELECT doc_id, file_name, created_at, md5(xml) AS payload_md5 FROM edi_documents),
g AS (
    SELECT file_name, payload_md5, count(*) AS copies, min(doc_id) AS first_doc_id,
           min(created_at) AS first_landed, max(created_at) AS last_landed
    FROM d GROUP BY file_name, payload_md5 HAVING count(*) > 1
)
SELECT d.doc_id, d.file_name, d.payload_md5, g.copies, g.first_doc_id, d.doc_id = g.first_doc_id AS is_first,
       g.first_landed, g.last_landed
FROM d JOIN g USING (file_name, payload_md5)
"""


def partner_backlog(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per document type and trading partner: documents, waiting (N or R), failed (E), done (Y),
    the oldest waiting document's landing time and its age in days at ``as_of``.

    Documents whose partner cannot be read count under a NULL partner.
    """
    waiting = F.col("flag").isin("N", "R")
    x = shred.header_keys(raw_documents(spark, data_dir).select("doc_type", "xml", "flag", "created_at"))
    g = x.groupBy("doc_type", "partner").agg(
        F.count("*").alias("documents"),
        F.count_if(waiting).alias("waiting"),
        F.count_if(F.col("flag") == "E").alias("failed"),
        F.count_if(F.col("flag") == "Y").alias("done"),
        F.min(F.when(waiting, F.col("created_at"))).alias("oldest_waiting"),
    )
    return g.withColumn("oldest_waiting_days", age_days(as_of, F.col("oldest_waiting")))
