"""Secret scans with a ledger of scanned blobs.

Every version of every path is addressed by the SHA-256 of its text.  The ledger says which blobs were scanned
with which rule versions and what was found, so a run scans only pairs of blob and rule version that are new, once
for all paths and versions that share the text.  Findings are then joined back to every path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.llm.tables import new_folder
from tradehub.sources.tables import table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds leftmost non-overlapping matches; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
RULES = (*BASE_RULES, Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"))
BLOCK = 256     # pieces of a text added up at a time
LEDGER_SCHEMA = ("blob string, rules array<string>, "
                 "spans array<struct<start: int, rank: int, end: int, kind: string, rule: string>>")


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule's matches in code points, end exclusive, in text order.

    The pieces between matches and the matches themselves add up to each match's place.  They are added up in blocks, whose
    spans are then moved to where the block begins, so that the time grows with the number of matches and not with its square.
    """
    empty = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, kind: string, rule: string>>)")
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"),
                          F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"), F.lit(rule.key).alias("rule"))

    def add_piece(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        keep = F.coalesce(F.length(piece["value"]) >= max(rule.least, 1), F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span(start, end))))
                        .otherwise(done["spans"]).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: span(s["start"] + done["at"], s["end"] + done["at"]))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(moved)).alias("blocks"))

    def all_spans(pieces: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK)), lambda first: F.aggregate(
            F.slice(pieces, first, BLOCK), F.struct(F.lit(0).alias("at"), empty.alias("spans")), add_piece))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array_repeat(empty, 0).alias("blocks")), add_block,
                           lambda done: F.flatten(done["blocks"]))

    # The array of one gives the pieces a name, so that they aren't cut anew for every block.
    return F.when(text.rlike(rule.pattern), F.transform(F.array(pieces), all_spans)[0]).otherwise(empty)


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row of ``versions`` (path, text), scanning only what the ledger lacks.

    Returns (path, blob, spans), one row per input row; spans are ordered by start, then by the rules' order.
    A null text counts as empty.  New scans are appended to the Parquet ledger at ``ledger_path``, which is
    created when there is none.
    """
    spark = versions.sparkSession
    keys = [rule.key for rule in rules]
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    known = (ledger.select("blob", F.explode("rules").alias("rule")).where(F.col("rule").isin(keys))
             .groupBy("blob").agg(F.collect_set("rule").alias("known")))
    wanted = F.array(*map(F.lit, keys))
    pending = (texts.groupBy("blob").agg(F.min("path").alias("path")).join(known, "blob", "left")
               .withColumn("todo", F.when(F.col("known").isNull(), wanted).otherwise(F.array_except(wanted, "known")))
               .where(F.size("todo") > 0).select(F.col("blob").alias("address"), F.col("path").alias("at"), "todo"))
    unseen = texts.join(pending, (F.col("blob") == F.col("address")) & F.col("path").eqNullSafe(F.col("at")))
    no_spans = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, kind: string, rule: string>>)")
    found = [F.when(F.array_contains("todo", rule.key), find_spans(F.col("text"), rule, i)).otherwise(no_spans)
             for i, rule in enumerate(rules)]
    (unseen.select("blob", F.col("todo").alias("rules"), F.concat(*found).alias("spans"))
     .dropDuplicates(["blob"]).write.mode("append").parquet(ledger_path))

    results = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.size("spans") > 0)
               .select("blob", F.explode("spans").alias("span")).where(F.col("span.rule").isin(keys))
               .groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans")))
    return texts.select("path", "blob").join(results, "blob", "left").select(
        "path", "blob", F.coalesce("spans", no_spans).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, a digest of the base findings, and all spans."""
    versions = table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(versions, new_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select(F.col("path").alias("doc_id"), count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
