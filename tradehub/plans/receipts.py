"""944 transfer receipts: shredding, warehouses, lots, rows and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.functions.columns import normalize_uom, to_qty
from tradehub.operators import rules
from tradehub.operators import shred
from tradehub.plans.common import DEFAULT_AS_OF, as_of_ts, parsed
from tradehub.plans.warehouses import attach_org, orgs
from tradehub.sources.tables import table

RECEIPT_TIME = "T08:00:00+00:00"


def shred_receipt_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parseable receipt: partner, shipment id, receipt date, locations and counts."""
    return shred.receipt_headers(parsed(spark, data_dir, "944"))


def shred_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per receipt line at either depth, direct lines numbered before packed ones."""
    return shred.receipt_lines(parsed(spark, data_dir, "944"))


def with_lot(lines: DataFrame) -> DataFrame:
    """Lot of each line: own LT reference, else a nested one, else the warehouse lot."""
    lot = F.coalesce("lt_reference", "nested_lt_reference", "warehouse_lot")
    source = (F.when(F.col("lt_reference").isNotNull(), F.lit("REFERENCE"))
              .when(F.col("nested_lt_reference").isNotNull(), F.lit("NESTED"))
              .when(F.col("warehouse_lot").isNotNull(), F.lit("WAREHOUSE")))
    return lines.withColumn("lot", lot).withColumn("lot_source", source)


def resolve_receipt_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot of each receipt line: its own LT reference, else a nested one, else the warehouse lot id."""
    lines = with_lot(shred.receipt_lines(parsed(spark, data_dir, "944", nested_lots=True)))
    return lines.select("doc_id", "line_number", "lot", F.col("lot_source").alias("source"))


def receipt_orgs(headers: DataFrame, orgs_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Receiving (ST) and shipping (SF) organisations of each receipt.

    First by exact partner and location; else the smallest org of the
    deliveries named by the shipment id, when that org sits at the location.
    """
    by_delivery = (deliveries.filter(F.col("delivery_name").isNotNull())
                   .groupBy("delivery_name").agg(F.min("org_id").alias("_dorg")))
    loc_of = orgs_df.select(F.col("org_id").alias("_dorg"), F.col("location_code").alias("_dloc"))
    x = headers.join(by_delivery, headers["shipment_id"] == by_delivery["delivery_name"], "left").drop("delivery_name")
    x = x.join(loc_of, "_dorg", "left")
    for role, col in (("to", "st_location"), ("from", "sf_location")):
        x = attach_org(x, orgs_df, "partner", col, f"_{role}_direct")
        x = x.withColumn(f"{role}_org_id", F.coalesce(
            F.col(f"_{role}_direct"), F.when(F.col("_dloc") == F.col(col), F.col("_dorg"))))
    return x.drop("_dorg", "_dloc", "_to_direct", "_from_direct")


def resolve_receipt_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiving and shipping warehouses of each receipt, by partner and location or through its delivery."""
    h = shred.receipt_headers(parsed(spark, data_dir, "944"))
    r = receipt_orgs(h, orgs(spark, data_dir), table(spark, data_dir, "delivery_details"))
    return r.select("doc_id", "to_org_id", "from_org_id")


def receipt_line_rows(headers: DataFrame, lines: DataFrame, as_of: str) -> DataFrame:
    date = F.concat(F.coalesce(F.col("date_02"), F.date_format(as_of_ts(as_of), "yyyy-MM-dd")), F.lit(RECEIPT_TIME))
    h = headers.select("doc_id", date.alias("transaction_date"), F.col("shipment_id").alias("shipment_number"),
                       "st_location", "sf_location")
    return lines.join(h, "doc_id").select(
        "doc_id", "line_number", "transaction_date", "shipment_number", "st_location", "sf_location",
        to_qty(F.col("ship_qty")).alias("quantity"),
        normalize_uom(F.col("uom")).alias("uom"),
        F.lit("RECEIVE").alias("transaction_type"),
        F.lit("DELIVER").alias("auto_transact"),
        F.lit("TRANSFER ORDER").alias("source_document"),
        F.lit("AVAILABLE").alias("subinventory"),
        F.lit("RCV").alias("receipt_source"),
        F.lit("STD").alias("document_type"),
    )


def receipt_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF[:10]) -> DataFrame:
    """Receiving interface lines: header date, shipment number and locations, quantities, units and defaults."""
    docs = parsed(spark, data_dir, "944", reuse=True)
    return receipt_line_rows(shred.receipt_headers(docs), shred.receipt_lines(docs), as_of)


LINE_RULES = [
    ("ITEM", "vendor_part", "Item is missing"),
    ("QUANTITY", "ship_qty", "Quantity is missing"),
    ("UOM", "uom", "Unit of measure is missing"),
    ("LOT", "lot", "Lot is missing"),
]


def validate_receipt_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    h = headers.select("doc_id", (F.col("shipment_id").isNull() | F.col("date_02").isNull()).alias("header_fails"))
    x = with_lot(lines).join(h, "doc_id")
    line_rules = [rules.Rule(n, F.col(c).isNull(), m) for n, c, m in LINE_RULES]
    fails = rules.failed_rules([line_rules])
    header_rule = rules.Rule("HEADER", F.col("header_fails"), "Shipment number or receipt date is missing")
    return x.select(
        "*",
        fails.alias("line_fails"),
        F.when(F.col("header_fails") | (F.array_size(fails) > 0), F.lit(rules.PRE_VALIDATION_ERROR)).alias("error_code"),
        rules.messages([[header_rule] + line_rules]).alias("error_message"),
    )


def validate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing shipment number or date per receipt, and missing item, quantity, unit or lot per line."""
    docs = parsed(spark, data_dir, "944", reuse=True, nested_lots=True)
    v = validate_receipt_lines(shred.receipt_headers(docs), shred.receipt_lines(docs))
    return v.select("doc_id", "line_number", "header_fails", "line_fails", "error_code")


def process_transfer_receipts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF[:10]) -> DataFrame:
    """Pending receipts -> receiving rows with warehouses, lots, units, dates and messages.

    One row per receipt line carrying its header's resolved organisations; a receipt without lines keeps one row.
    """
    docs = parsed(spark, data_dir, "944", flags=("N", "R"), reuse=True, nested_lots=True)
    headers = shred.receipt_headers(docs)
    lines = shred.receipt_lines(docs)
    hdr = receipt_orgs(headers, orgs(spark, data_dir), table(spark, data_dir, "delivery_details"))
    rows = receipt_line_rows(headers, lines, as_of)
    checks = validate_receipt_lines(headers, lines).select("doc_id", "line_number", "lot", "error_code", "error_message")
    of_header = ["transaction_date", "shipment_number", "st_location", "sf_location"]
    head = receipt_line_rows(headers, headers.select("doc_id", *[F.lit(None).cast("string").alias(c) for c in
                                                                 ("line_number", "ship_qty", "uom")]), as_of)
    lines_checked = rows.drop(*of_header).join(checks, ["doc_id", "line_number"])
    full = (head.select("doc_id", *of_header).join(lines_checked, "doc_id", "left")
            .join(hdr.select("doc_id", "partner", "to_org_id", "from_org_id"), "doc_id").withColumn("flag", F.lit("N")))
    return full.select("doc_id", "line_number", *[c for c in full.columns if c not in ("doc_id", "line_number")])
