"""Stock and fulfilment over all warehouse documents: the daily ledger and what is still open per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradehub.functions.columns import QTY_TYPE, normalize_uom, to_qty
from tradehub.operators import shred
from tradehub.plans.common import parsed
from tradehub.plans.receipts import receipt_orgs, with_lot
from tradehub.plans.warehouses import attach_org, orgs
from tradehub.sources.store import publish
from tradehub.sources.tables import table


def newest_per_key(docs: DataFrame, key: Column) -> DataFrame:
    """Documents without a later one (created_at, then doc_id) of the same key; those without a key all stay."""
    keyed = docs.select(key.alias("_key"), "created_at", "doc_id")
    stay = (keyed.filter("_key is not null").groupBy("_key").agg(F.max(F.struct("created_at", "doc_id")).alias("w"))
            .select("w.doc_id").union(keyed.filter("_key is null").select("doc_id")))
    return docs.join(stay.distinct(), "doc_id", "left_semi")


def newest_documents(spark: SparkSession, data_dir: str, doc_type: str, nested_lots: bool = False) -> DataFrame:
    """Parsed warehouse documents of a type, only the newest of each shipment or adjustment."""
    key = "HeaderDetail.ShipmentIdentification" if doc_type == "944" else (
        "ShipmentHeader.ShipmentIdentification" if doc_type == "945" else "HeaderOrder.DocumentId")
    return newest_per_key(parsed(spark, data_dir, doc_type, reuse=True, nested_lots=nested_lots), F.col(f"doc.Header.{key}"))


def _day(text: Column) -> Column:
    """The date written as yyyy-MM-dd, else the landing date."""
    return F.coalesce(F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date")), F.to_date("created_at"))


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the newest warehouse documents: where, what, when, and the quantity in its column."""
    warehouses = orgs(spark, data_dir)
    columns = ("received", "shipped", "adjusted")

    def moves(lines: DataFrame, headers: DataFrame, doc_type: str, kind: str, qty: str) -> DataFrame:
        quantities = [(to_qty(F.col(qty)) if c == kind else F.lit(0).cast(QTY_TYPE)).alias(c) for c in columns]
        return lines.join(headers.select("doc_id", "org_id", "day"), "doc_id").select(
            "doc_id", F.lit(doc_type).alias("doc_type"), "org_id", F.col("vendor_part").alias("item"),
            normalize_uom(F.col("uom")).alias("uom"), "day", F.col(qty).alias("quantity"), *quantities)

    def newest(doc_type: str) -> tuple[DataFrame, DataFrame]:
        docs = newest_documents(spark, data_dir, doc_type)
        return docs, docs.select("doc_id", "created_at")

    docs, landed = newest("944")
    headers = receipt_orgs(shred.receipt_headers(docs), warehouses, table(spark, data_dir, "delivery_details")).join(landed, "doc_id")
    received = moves(shred.receipt_lines(docs), headers.withColumns({"org_id": F.col("to_org_id"), "day": _day(F.col("date_02"))}),
                     "944", "received", "ship_qty")
    docs, landed = newest("945")
    headers = attach_org(shred.shipment_headers(docs), warehouses, "partner", "sf_location").join(landed, "doc_id")
    shipped = moves(shred.shipment_lines(docs), headers.withColumn("day", _day(F.col("ship_date"))), "945", "shipped", "ship_qty")
    docs, landed = newest("947")
    header = F.col("doc.Header")
    headers = attach_org(docs.select(
        "doc_id", "created_at", header["HeaderOrder"]["TradingPartnerId"].alias("partner"), header["HeaderOrder"]["Date"].alias("date"),
        F.try_element_at(header["Address"], F.lit(1))["AddressLocationNumber"].alias("location")), warehouses, "partner", "location")
    adjusted = moves(shred.adjustment_lines(docs), headers.withColumn("day", _day(F.col("date"))), "947", "adjusted", "qty")
    return received.unionByName(shipped).unionByName(adjusted)


def inventory_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received, shipped and adjusted stock per organisation, item, unit and day, with the running balance.

    Only the newest document of each shipment or adjustment counts, so landing a file again changes nothing.  Lines
    that can't be booked are written to ``unbooked_lines`` with the reason.
    """
    quantity = F.col("received") + F.col("shipped") + F.col("adjusted")
    reason = (F.when(F.col("org_id").isNull(), F.lit("NO_ORGANISATION")).when(F.col("item").isNull(), F.lit("NO_ITEM"))
              .when(quantity.isNull(), F.lit("NO_QUANTITY")))
    lines = publish(spark, "stock_movements", stock_movements(spark, data_dir).withColumn("reason", reason), data_dir)
    publish(spark, "unbooked_lines", lines.filter("reason is not null").drop("received", "shipped", "adjusted"), data_dir)
    days = lines.filter("reason is null").groupBy("org_id", "item", "uom", "day").agg(
        *[F.sum(c).cast(QTY_TYPE).alias(c) for c in ("received", "shipped", "adjusted")])
    # A window holds one row per day, however many lines were booked.
    so_far = Window.partitionBy("org_id", "item", "uom").orderBy("day")
    return days.withColumn("balance", F.sum(F.col("received") - F.col("shipped") + F.col("adjusted")).over(so_far).cast(QTY_TYPE))


def order_fill_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, shipped and open quantity of every live order and item, over all shipping advices.

    Only the newest document of each shipment counts.  A shipped line goes to the order its depositor number names and
    to the item its part number names, the smallest id each if there are several.
    """
    orders = table(spark, data_dir, "sales_orders").filter(~F.col("canceled_flag").eqNullSafe("Y"))
    ordered = (table(spark, data_dir, "sales_lines").filter(~F.col("line_status").eqNullSafe("CANCELED"))
               .join(orders, "header_id", "left_semi").groupBy("header_id", "item_id")
               .agg(F.coalesce(F.sum("ordered_qty"), F.lit(0)).cast(QTY_TYPE).alias("ordered")))
    by_number = (orders.join(ordered, "header_id", "left_semi").groupBy(F.col("source_order_number").alias("order_number"))
                 .agg(F.min("header_id").alias("header_id")))
    by_part = table(spark, data_dir, "inv_items").groupBy(F.col("item_number").alias("vendor_part")).agg(F.min("item_id").alias("item_id"))
    docs = newest_documents(spark, data_dir, "945")
    # Summed per document and part first, so that a part on very many lines stays small in the joins.
    lines = shred.shipment_lines(docs).groupBy("doc_id", "order_number", "vendor_part").agg(F.sum(to_qty(F.col("ship_qty"))).alias("qty"))
    shipped = (lines.join(by_number, "order_number").join(by_part, "vendor_part").groupBy("header_id", "item_id", "doc_id").agg(F.sum("qty").alias("qty"))
               .groupBy("header_id", "item_id").agg(F.sum("qty").alias("qty"), F.count("*").alias("shipments")))
    zero = F.lit(0).cast(QTY_TYPE)
    x = ordered.join(shipped, ["header_id", "item_id"], "left").withColumns({
        "shipped": F.coalesce(F.col("qty").cast(QTY_TYPE), zero), "shipments": F.coalesce("shipments", F.lit(0).cast("long"))})
    status = (F.when(F.col("shipments") == 0, F.lit("NOT_SHIPPED")).when(F.col("shipped") == F.col("ordered"), F.lit("Y"))
              .when(F.col("shipped") < F.col("ordered"), F.lit("SHORT_SHIP")).otherwise(F.lit("OVER_SHIP")))
    return x.select("header_id", "item_id", "ordered", "shipped", "shipments",
                    F.greatest(F.col("ordered") - F.col("shipped"), zero).cast(QTY_TYPE).alias("open_qty"), status.alias("status"))


def lot_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """For a recall: how much of each lot came in, went out and was adjusted, and which orders and customers got it.

    One row per lot, item and unit over the newest document of each shipment or adjustment.  A line that names several lots
    counts in full for each.  Quantities that aren't numbers count as 0.  No recall reaches shipped lines without a lot, so
    these are written to ``shipped_without_lot``.
    """
    columns = ("received", "shipped", "adjusted")

    def moved(lines: DataFrame, kind: str, lot: str, qty: str, order: Column) -> DataFrame:
        amount = F.coalesce(to_qty(F.col(qty)), F.lit(0).cast(QTY_TYPE))
        return lines.select(F.col(lot).alias("lot"), F.col("vendor_part").alias("item"), normalize_uom(F.col("uom")).alias("uom"),
                            order.alias("order_number"), *[(amount if c == kind else F.lit(0).cast(QTY_TYPE)).alias(c) for c in columns])

    no_order = F.lit(None).cast("string")
    receipts = with_lot(shred.receipt_lines(newest_documents(spark, data_dir, "944", nested_lots=True)))
    shipments = shred.shipment_lines(newest_documents(spark, data_dir, "945"))
    adjustments = shred.adjustment_lines(newest_documents(spark, data_dir, "947")).withColumn("lot", F.explode(F.array_distinct("lots")))
    publish(spark, "shipped_without_lot", shipments.filter("lt_reference is null")
            .select(*shred.SHIPMENT_LINE_KEYS, "order_number", "vendor_part", "ship_qty", "uom"), data_dir)
    lines = (moved(receipts, "received", "lot", "ship_qty", no_order)
             .unionByName(moved(shipments, "shipped", "lt_reference", "ship_qty", F.col("order_number")))
             .unionByName(moved(adjustments, "adjusted", "lot", "qty", no_order))
             .filter("lot is not null and item is not null"))
    # Summed per order first: a lot then has a row per order, however many lines moved it.
    per_order = lines.groupBy("lot", "item", "uom", "order_number").agg(*[F.sum(c).alias(c) for c in columns])
    buyers = (table(spark, data_dir, "sales_orders").filter("source_order_number is not null")
              .groupBy(F.col("source_order_number").alias("order_number")).agg(F.collect_set("partner_code").alias("partners")))
    return per_order.join(buyers, "order_number", "left").groupBy("lot", "item", "uom").agg(
        *[F.sum(c).cast(QTY_TYPE).alias(c) for c in columns], F.array_sort(F.collect_set("order_number")).alias("orders"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("partners")))).alias("customers"))
