"""Export of every pending interface document of the four types as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.functions.columns import ORDER_UOM_MAP, concat_skip_nulls, normalize_uom
from tradehub.operators import aggregate, export, shred
from tradehub.plans import adjustments, orders, receipts, shipments
from tradehub.plans.common import DEFAULT_AS_OF, parsed
from tradehub.sources.tables import table


def export_orders(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    headers, lines = orders.process_orders(
        parsed(spark, data_dir, "850", flags=orders.PENDING, reuse=True), orders._accounts(spark, data_dir), table(spark, data_dir, "customer_sites"),
        table(spark, data_dir, "location_lookups"), table(spark, data_dir, "inv_items"),
        table(spark, data_dir, "item_xrefs"), as_of, orders.order_versions(spark, data_dir))
    h = headers.filter(F.col("flag").isin("N", "P")).drop("flag")
    return export.to_json_lines(export.nest(h, lines.drop("flag"), ["doc_id"], ["line_number"], "Order_Lines"),
                                "850", "Unprocessed_Orders")


def _with_line(rows: DataFrame) -> DataFrame:
    """Rows of a line; documents without lines have one row without a line number."""
    return rows.filter(F.col("line_number" if "line_number" in rows.columns else shipments.KEYS[-1]).isNotNull())


def export_receipts(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    rows = receipts.process_transfer_receipts(spark, data_dir, as_of[:10])
    h = rows.select("doc_id", "shipment_number", "transaction_date", "to_org_id", "from_org_id", "partner").distinct()
    lines = _with_line(rows).drop("shipment_number", "to_org_id", "from_org_id", "partner", "flag")
    return export.to_json_lines(export.nest(h, lines, ["doc_id"], ["line_number"], "lines"), "944",
                                "Unprocessed_Receipts")


def export_shipments(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    rows = shipments.process_shipping_advices(spark, data_dir, as_of)
    hcols = ["doc_id", "shipment", "external_reference", "packing_unit", "shipment_gross_weight", "weight_uom",
             "ship_date_central", "action"]
    h = rows.select(*hcols).distinct()
    lines = _with_line(rows).drop(*[c for c in hcols if c != "doc_id"], "flag")
    return export.to_json_lines(export.nest(h, lines, ["doc_id"], shipments.MATCH_KEYS[1:], "Shipment_Lines"), "945",
                                "Unprocessed_Shipments")


def export_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = adjustments.process_inventory_adjustments(spark, data_dir).drop("error_code", "error_message", "flag")
    h = rows.select("doc_id", "document_id", "org_id", "org_name").distinct()
    lines = _with_line(rows).drop("document_id", "org_id", "org_name")
    return export.to_json_lines(export.nest(h, lines, ["doc_id"], ["line_number"], "transactions"), "947",
                                "UnprocessedInventoryTransactions")


def export_unprocessed_documents(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One JSON line per pending interface document (850, 944, 945, 947) with its lines."""
    return (export_orders(spark, data_dir, as_of)
            .unionByName(export_receipts(spark, data_dir, as_of))
            .unionByName(export_shipments(spark, data_dir, as_of))
            .unionByName(export_adjustments(spark, data_dir)))


def export_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pending purchase order that no newer version replaces, as one JSON text that is the same character for character."""
    docs = orders.without_older(parsed(spark, data_dir, "850", flags=orders.PENDING, reuse=True), orders.order_versions(spark, data_dir))
    accounts, sites = orders._accounts(spark, data_dir), table(spark, data_dir, "customer_sites")
    dates = docs.select("doc_id", "file_name", *aggregate.pivot_dates(F.col("doc.Header.Dates")))
    heads = shred.order_headers(docs).join(dates, "doc_id")
    customers = orders.customer_lookup(accounts, sites)
    heads = heads.join(customers, heads["partner"] == customers["partner_code"], "left")
    heads = orders.resolve_bill_to(heads, orders.bill_to_lookup(accounts, sites))

    lines = shred.order_lines(docs.withColumn("partner", F.col("doc.Header.OrderHeader.TradingPartnerId")), keep=("partner",))
    lines = orders.resolve_items(lines, orders.item_lookup(table(spark, data_dir, "inv_items"), table(spark, data_dir, "item_xrefs"), accounts, sites))
    line = export.exact_object({
        "SOURCE_TRANSACTION_LINE_NUMBER": F.col("line_number"), "PRODUCT_NUMBER": F.col("item_number"), "ORDERED_QUANTITY": F.col("order_qty"),
        "ORDERED_UOM_CODE": normalize_uom(F.col("uom"), ORDER_UOM_MAP), "EDI_PRICE": F.col("price")})
    ordered = F.array_sort(F.collect_list(F.struct("line_number", line.alias("json"))))
    nested = lines.groupBy("doc_id").agg(export.exact_array(F.transform(ordered, lambda x: x["json"])).alias("lines"))
    return heads.join(nested, "doc_id", "left").select("doc_id", export.exact_object({
        "FILE_NAME": F.col("file_name"), "TRANSACTION_ID": concat_skip_nulls(F.col("partner"), F.col("po_number")),
        "SOURCE_TRANSACTION_SYSTEM": F.lit("EDI"), "CUSTOMER_PO_NUMBER": F.col("po_number"), "TRANSACTIONAL_CURRENCY_CODE": F.lit("USD"),
        "TRANSACTION_ON": F.col("po_date"), "TRANSACTION_TYPE_CODE": F.lit("EDI_ORDER"), "PARTIAL_SHIP_ALLOWED_FLAG": F.lit("false"),
        "PRICED_ON": F.col("po_date"), "FREEZE_PRICE_FLAG": F.lit("false"), "FREEZE_SHIPPING_CHARGE_FLAG": F.lit("false"),
        "SUBMITTED_FLAG": F.lit("true"), "REQUESTED_SHIP_DATE": F.col("ship_date"), "REQUESTED_ARRIVAL_DATE": F.col("arrival_date"),
        "LATEST_ACCEPTABLE_SHIP_DATE": F.col("latest_date"), "EARLIEST_ACCEPTABLE_SHIP_DATE": F.col("earliest_date"),
        "PARTY_NAME": F.col("party_name"), "ACCOUNT_NUMBER": F.col("account_number"), "PARTY_NUMBER": F.col("party_number"),
        "SITE_USE_ID": F.col("bill_to_site_use_id"), "DEPT_NUMBER": F.col("st_location"), "Order_Lines:": F.col("lines")}).alias("json"))
