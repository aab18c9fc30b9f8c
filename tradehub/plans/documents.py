"""Raw-document jobs: landing, backlog, retention, quarantine, batch close, units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.functions.columns import ORDER_UOM_MAP, UOM_MAP, normalize_uom
from tradehub.operators import rules
from tradehub.operators import shred
from tradehub.operators import state
from tradehub.operators.doc_schemas import DOC_TYPES
from tradehub.operators.sections import sections
from tradehub.plans.common import DEFAULT_AS_OF, DEFAULT_RUN_ID, as_of_ts, raw_documents
from tradehub.session import materialize
from tradehub.sources.store import publish

PENDING = ("N", "R")


def land(raw: DataFrame, run_id: str, as_of: str) -> DataFrame:
    """One staging row per landed file, state N; copies of a file stay separate rows."""
    return raw.select(
        "doc_id", "file_name", "doc_type", "xml",
        F.lit(run_id).alias("run_id"),
        as_of_ts(as_of).alias("landed_at"),
        F.lit("N").alias("state"),
        F.lit(None).cast("string").alias("error_code"),
        F.lit(None).cast("string").alias("error_message"),
    )


def land_documents(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One staging row per landed file, state N, stamped with the run and landing time."""
    return land(raw_documents(spark, data_dir), run_id, as_of)


def land_files(spark: SparkSession, paths: list[str], doc_type: str, run_id: str = DEFAULT_RUN_ID,
               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Land XML files straight from storage: one staging row per file, state N.

    The document id is a 64-bit hash of the file's full path, so landing the
    same files again gives the same ids, and copies under other names stay
    separate documents.
    """
    from tradehub.sources.files import read_documents
    docs = read_documents(spark, paths, doc_type).withColumn("doc_id", F.xxhash64(F.col("file_path")))
    return land(docs.drop("file_path"), run_id, as_of)


def pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents waiting for work: state exactly N or R."""
    return (raw_documents(spark, data_dir).filter(F.col("flag").isin(*PENDING))
            .select("doc_id", "doc_type", "flag", "created_at"))


def document_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document type: documents still N or R, and all documents."""
    return (raw_documents(spark, data_dir).groupBy("doc_type")
            .agg(F.count_if(F.col("flag").isin(*PENDING)).alias("backlog"), F.count("*").alias("total")))


# The landing, backlog and retention jobs stated in SQL over the edi_documents
# table, with the default run id and as-of time; tests compare the jobs with them.
PENDING_DOCUMENTS_SQL = """
SELECT doc_id, doc_type, flag, created_at
FROM edi_documents
WHERE flag IN ('N', 'R')
"""

DOCUMENT_BACKLOG_SQL = """
SELECT doc_type,
       count(*) FILTER (WHERE flag IN ('N', 'R')) AS backlog,
       count(*) AS total
FROM edi_documents
GROUP BY doc_type
"""

LAND_DOCUMENTS_SQL = """
SELECT doc_id, file_name, doc_type, xml,
       '100000001' AS run_id,
       TIMESTAMP '2024-07-01 00:00:00' AS landed_at,
       'N' AS state,
       CAST(NULL AS VARCHAR) AS error_code,
       CAST(NULL AS VARCHAR) AS error_message
FROM edi_documents
"""

PURGE_RAW_DOCUMENTS_SQL = """
SELECT doc_id,
       CAST(date_diff('day', CAST(created_at AS DATE), DATE '2024-07-01') AS INTEGER) AS age_days,
       date_diff('day', CAST(created_at AS DATE), DATE '2024-07-01') > 90 AS purged
FROM edi_documents
"""


def purge_raw_documents(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 90,
                        only_done: bool = False) -> DataFrame:
    """Which raw documents fall outside the retention window (older than ``days`` calendar days)."""
    return state.purge(raw_documents(spark, data_dir), as_of, days, only_done)


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per document; quarantined documents are written with their message."""
    checked = shred.check_documents(raw_documents(spark, data_dir))
    quarantined = (checked.filter(~F.col("ok"))
                   .select("doc_id", "file_name", "doc_type", "run_id", "created_at", "xml", "error_message"))
    publish(spark, "quarantined_documents", quarantined, data_dir)
    return checked.select("doc_id", "doc_type", "ok", "error_message")


def close_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch (N, R) documents become Y when they parse, E with the reason otherwise.

    Each document is judged on its own, so one bad file never stops the batch.
    """
    return state.close_batch(shred.check_documents(raw_documents(spark, data_dir)))


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document units mapped to target units, for the line rows of all four types."""
    raw = raw_documents(spark, data_dir)
    parts = [
        ("850", shred.order_lines(shred.parseable(raw, "850")), ["line_number"], ORDER_UOM_MAP),
        ("944", shred.receipt_lines(shred.parseable(raw, "944")), ["line_number"], UOM_MAP),
        ("945", shred.shipment_lines(shred.parseable(raw, "945")), shred.SHIPMENT_LINE_KEYS[1:], UOM_MAP),
        ("947", shred.adjustment_lines(shred.parseable(raw, "947")), ["line_number"], UOM_MAP),
    ]
    out = None
    for t, df, keys, mapping in parts:
        x = df.select("doc_id", F.lit(t).alias("doc_type"),
                      F.concat_ws(".", *[F.col(k).cast("string") for k in keys]).alias("line_ref"),
                      F.col("uom").alias("uom_raw"), normalize_uom(F.col("uom"), mapping).alias("uom"))
        out = x if out is None else out.unionByName(x)
    return out


def shred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every section of every document, whatever its layout, in one long table.

    One row per element that has child elements: document type, section path, doc_id, the positions of the section and its
    ancestors joined by '.', and its own fields as a map from name to text (of repeated ones, the first).
    """
    fields = F.transform(F.filter("fields", lambda f: f["field_pos"] == 1), lambda f: F.struct(f["field"], f["value"]))
    rows = sections(raw_documents(spark, data_dir).select("doc_id", "doc_type", "xml"))
    return rows.filter(F.col("staged") & (F.col("section") != "")).select(
        "doc_type", "section", "doc_id", F.col("positions").alias("position"), F.map_from_entries(fields).alias("fields"))


def rule_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered landing checks over every document, every failing rule reported.

    Tier 1: file name, known type and non-empty text; tier 2 (only when tier 1
    passes): well-formed XML, then the root element of its type.
    """
    checked = shred.check_documents(raw_documents(spark, data_dir))
    tier1 = [
        rules.Rule("FILE_NAME", F.col("file_name").isNull() | (F.trim("file_name") == ""), "File name is missing"),
        rules.Rule("DOC_TYPE", ~F.coalesce(F.col("doc_type").isin(*DOC_TYPES), F.lit(False)), "Unknown document type"),
        rules.Rule("EMPTY", F.col("xml").isNull() | (F.trim("xml") == ""), "Document is empty"),
    ]
    tier2 = [
        rules.Rule("NOT_WELL_FORMED", F.col("error_message") == shred.MSG_NOT_WELL_FORMED, shred.MSG_NOT_WELL_FORMED),
        rules.Rule("WRONG_ROOT", F.col("error_message") == shred.MSG_BAD_STRUCTURE, shred.MSG_BAD_STRUCTURE),
    ]
    fails = rules.failed_rules([tier1, tier2])
    return checked.select("doc_id", "doc_type", fails.alias("fails"), rules.error_code(fails).alias("error_code"),
                          rules.messages([tier1, tier2]).alias("error_message"))


def drop_documents_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop shipments without a ship date from every staged section; return remaining lines.

    The staged rows are the shipment headers, the shipment lines and the rows of every other section of the documents; each
    table loses the dropped documents by an anti join and is written as a new version, and the kept lines are returned.
    """
    raw = raw_documents(spark, data_dir).filter(F.col("doc_type") == "945")
    docs = materialize(shred.parseable(raw, "945"))
    staged = {"header": shred.shipment_headers(docs), "line": shred.shipment_lines(docs),
              "section": sections(raw.select("doc_id", "doc_type", "xml")).filter("staged").drop("staged")}
    dropped = materialize(staged["header"].filter(F.col("ship_date").isNull()).select("doc_id"))
    kept = {name: publish(spark, f"staged_945_{name}", df, data_dir) for name, df in shred.drop_documents(staged, dropped).items()}
    return kept["line"].select(*shred.SHIPMENT_LINE_KEYS)
