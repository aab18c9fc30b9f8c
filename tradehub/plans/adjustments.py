"""947 inventory adjustments: lines, lots, totals, transactions and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.functions.columns import QTY_TYPE, normalize_uom, to_qty
from tradehub.operators import rules
from tradehub.operators import shred
from tradehub.plans.common import parsed
from tradehub.plans.warehouses import attach_org, org_names, orgs

ADJUSTMENT_TIME = "T08:00:00-05:00"


def _lines(spark: SparkSession, data_dir: str, pending_only: bool = False) -> DataFrame:
    docs = parsed(spark, data_dir, "947", flags=("N", "R") if pending_only else None)
    return shred.adjustment_lines(docs, keep_empty=pending_only)


def shred_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per adjustment line with its document's header fields and its lot references."""
    return _lines(spark, data_dir).select(*shred.ADJUSTMENT_COLUMNS)


def lots(lines: DataFrame) -> DataFrame:
    """One row per LT reference of a line, with the line's quantity and the document date."""
    x = lines.select("doc_id", "line_number", "qty", "doc_date", F.posexplode("lot_refs").alias("p", "r"))
    return x.select(
        "doc_id", "line_number",
        (F.col("p") + 1).cast("int").alias("lot_pos"),
        F.col("r.ReferenceID").alias("lot_number"),
        F.col("r.Date").alias("lot_date"),
        to_qty(F.col("qty")).alias("quantity"),
        "doc_date",
    )


def adjustment_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lot reference of each adjustment line, with the line's quantity and the document date."""
    return lots(_lines(spark, data_dir))


def totals(lines: DataFrame) -> DataFrame:
    """Signed quantity of each line with a lot, counted once, and the document total of such lines."""
    x = lines.filter(F.array_size("lot_refs") > 0).select("doc_id", "line_number", to_qty(F.col("qty")).alias("quantity"))
    t = x.groupBy("doc_id").agg(F.sum("quantity").cast(QTY_TYPE).alias("doc_total"))
    return x.join(t, "doc_id")


def adjustment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed quantity of each adjustment line that has a lot, and the document's total over such lines."""
    return totals(_lines(spark, data_dir)).select("doc_id", "line_number", "quantity", "doc_total")


def transaction_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inventory transaction columns of each line, plus the ``keep`` columns."""
    q = to_qty(F.col("qty"))
    kind = F.when(q > 0, F.lit("Account Alias Receipt")).when(q < 0, F.lit("Account Alias Issue"))
    return lines.select(
        "doc_id", "line_number",
        q.alias("quantity"),
        kind.alias("transaction_type"),
        F.concat(F.col("doc_date"), F.lit(ADJUSTMENT_TIME)).alias("transaction_date"),
        normalize_uom(F.col("uom")).alias("uom"),
        F.lit("EDI").alias("source_code"),
        F.lit(1).alias("transaction_mode"),
        F.lit("AVAILABLE").alias("subinventory"),
        *keep,
    )


def adjustment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory transactions of adjustment lines: receipt or issue by sign, dated, with unit and defaults."""
    return transaction_rows(_lines(spark, data_dir))


def with_warehouse(lines: DataFrame, orgs_df: DataFrame) -> DataFrame:
    x = attach_org(lines, orgs_df, "partner", "location", "org_id")
    return x.join(org_names(orgs_df), "org_id", "left")


HEADER_RULES = [
    ("DOCUMENT_ID", "document_id", "Document id is missing"),
    ("DATE", "doc_date", "Adjustment date is missing"),
    ("PARTNER", "partner", "Trading partner is missing"),
    ("WAREHOUSE", "org_name", "Warehouse name not found"),
]


def validate(lines: DataFrame, orgs_df: DataFrame) -> DataFrame:
    x = with_warehouse(lines, orgs_df)
    lot_fails = F.aggregate(x["lot_refs"], F.lit(0),
                            lambda acc, r: acc + F.when(r["ReferenceID"].isNull() | r["Date"].isNull(), 1).otherwise(0))
    header = [rules.Rule(n, F.col(c).isNull(), m) for n, c, m in HEADER_RULES]
    fails = rules.failed_rules([header])
    lot_rule = rules.Rule("LOT", lot_fails > 0, "Lot number or lot date is missing")
    return x.select(
        "*",
        fails.alias("fails"),
        lot_fails.cast("int").alias("lot_fails"),
        F.when((F.array_size(fails) > 0) | (lot_fails > 0), F.lit(rules.PRE_VALIDATION_ERROR)).alias("error_code"),
        rules.messages([header + [lot_rule]]).alias("error_message"),
    )


def validate_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing document id, date, partner or warehouse per adjustment line, and incomplete lots."""
    return validate(_lines(spark, data_dir), orgs(spark, data_dir)).select(
        "doc_id", "line_number", "fails", "lot_fails", "error_code")


def process_inventory_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending adjustments -> one inventory transaction per line, with its lots and messages.

    A document without lines keeps one row.

    Validation, transaction columns and the lot list are all computed on the
    same line row, so the only join is the warehouse lookup.
    """
    lines = _lines(spark, data_dir, pending_only=True)
    checked = validate(lines, orgs(spark, data_dir))
    lot_list = F.transform("lot_refs", lambda r, i: F.struct((i + 1).cast("int").alias("lot_pos"),
                                                             r["ReferenceID"].alias("lot_number"),
                                                             r["Date"].alias("lot_date")))
    with_lots = checked.withColumn("lots", F.when(F.array_size("lot_refs") > 0, lot_list))
    return (transaction_rows(with_lots, keep=("org_id", "org_name", "error_code", "error_message", "document_id",
                                              "vendor_part", "lots"))
            .withColumn("flag", F.lit("N")))
