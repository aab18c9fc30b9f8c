"""945 shipping advices: shred, resolve, match to open fulfilment, validate, hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradehub.functions.columns import is_integer_text, normalize_uom, offset_text, to_qty
from tradehub.operators import aggregate as agg
from tradehub.operators import rules
from tradehub.operators import shred
from tradehub.plans.common import DEFAULT_AS_OF, as_of_ts, parsed
from tradehub.plans.warehouses import attach_org, orgs
from tradehub.sources.tables import table

KEYS = shred.SHIPMENT_LINE_KEYS
MATCH_KEYS = KEYS + ["match_no"]
TARGET_ZONE = "America/Chicago"


def shred_shipment_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parseable shipment: partner, shipment id, ship date, ship-from location and totals."""
    return shred.shipment_headers(parsed(spark, data_dir, "945"))


def shred_shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shipment line through order, pack and item levels; order levels without a header are skipped."""
    return shred.shipment_lines(parsed(spark, data_dir, "945"))


def merge_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment's header notes merged per note code in document order, cut to 4000 characters with ' ...'."""
    docs = parsed(spark, data_dir, "945")
    return agg.merge_notes(docs, F.col("doc.Header.Notes"))


def shipped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped quantity per shipment and item, and per item and lot, taken before any order matching."""
    t = agg.shipped_totals(shred.shipment_lines(parsed(spark, data_dir, "945")))
    return t.select(*KEYS, "item_total", "lot_total")


def headers_with_org(headers: DataFrame, orgs_df: DataFrame) -> DataFrame:
    """Warehouse of each shipment: exact partner and ship-from location."""
    return attach_org(headers, orgs_df, "partner", "sf_location", "org_id")


def match_lines(lines: DataFrame, headers: DataFrame, items: DataFrame, orders: DataFrame, order_lines: DataFrame,
                deliveries: DataFrame) -> DataFrame:
    """Item, open order, order line by item, and released, live delivery line of each shipped line.

    The order is found by its number alone; the order line needs order and item, the delivery line the order line.  A step
    that finds nothing leaves nulls and drops no row.  The override flag counts only on orders of the EDI context.

    Each right side is filtered and reduced before its join, so only real
    one-to-many matches multiply rows; ``match_no`` numbers them.
    """
    item = items.select("item_id", "org_id", "item_number").distinct()
    open_orders = (orders.filter((F.col("status") == "OPEN") & (F.col("canceled_flag") == "N") & F.col("cancel_request_date").isNull())
                   .select("header_id", F.col("source_order_number").alias("_son"),
                           F.when(F.col("flex_context") == "EDI", F.col("override_flag")).alias("override_flag")))
    ol = order_lines.select("line_id", F.col("header_id").alias("_lh"), F.col("item_id").alias("_li"), "line_number", "ordered_qty")
    dl = (deliveries.filter(F.col("fulfill_status").isNotNull() & (F.col("fulfill_status") != "CANCELED")
                            & (F.col("released_status") == "R"))
          .select("delivery_detail_id", F.col("line_id").alias("_dl")))

    def dealt(column: str) -> Column:
        """0 where a row can match, else a number by which such rows are dealt over all tasks."""
        return F.when(F.col(column).isNull(), F.xxhash64(*KEYS)).otherwise(0)

    x = lines.join(headers.select("doc_id", "org_id"), "doc_id", "left")
    x = x.join(item, (x["vendor_part"] == item["item_number"]) & (x["org_id"] == item["org_id"]), "left") \
        .drop(item["org_id"]).drop("item_number")
    x = x.join(open_orders, x["order_number"] == F.col("_son"), "left").drop("_son").withColumn("_deal", dealt("header_id"))
    ol = ol.withColumn("_own", F.lit(0).cast("long"))
    x = x.join(ol, (F.col("_lh") == F.col("header_id")) & (F.col("_li") == F.col("item_id")) & (F.col("_own") == F.col("_deal")), "left")
    x = x.drop("_lh", "_li", "_own").withColumn("_deal", dealt("line_id"))
    dl = dl.withColumn("_own", F.lit(0).cast("long"))
    x = x.join(dl, (F.col("_dl") == F.col("line_id")) & (F.col("_own") == F.col("_deal")), "left").drop("_dl", "_own", "_deal")
    w = Window.partitionBy(*KEYS).orderBy(*[F.asc_nulls_last(c) for c in ("header_id", "line_id", "delivery_detail_id", "item_id")])
    return x.withColumn("match_no", F.row_number().over(w).cast("int"))


def _inputs(spark: SparkSession, data_dir: str, pending_only: bool = False):
    docs = parsed(spark, data_dir, "945", flags=("N", "R") if pending_only else None, reuse=True)
    headers = headers_with_org(shred.shipment_headers(docs), orgs(spark, data_dir))
    lines = shred.shipment_lines(docs)
    matched = match_lines(lines, headers, table(spark, data_dir, "inv_items"), table(spark, data_dir, "sales_orders"),
                          table(spark, data_dir, "sales_lines"), table(spark, data_dir, "delivery_details"))
    return docs, headers, lines, matched


MATCH_COLUMNS = MATCH_KEYS + ["item_id", "header_id", "line_id", "delivery_detail_id", "ordered_qty", "override_flag"]


def match_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment line matched to open order fulfilment: item, order, order line and released delivery line."""
    return _inputs(spark, data_dir)[3].select(*MATCH_COLUMNS)


def classify(matched: DataFrame) -> DataFrame:
    ship = to_qty(F.col("ship_qty"))
    ordered = F.coalesce(F.col("ordered_qty"), F.lit(0).cast("decimal(28,6)"))
    qty = F.when(ship == ordered, F.lit("Y")).when(ship < ordered, F.lit("SHORT_SHIP")).otherwise(F.lit("OVER_SHIP"))
    number = F.col("line_number").cast("string")
    line = F.when(F.col("line_sequence") == number, F.lit("Y")).otherwise(
        F.concat(F.lit("LINE MISMATCH: XML = "), F.coalesce(F.col("line_sequence"), F.lit("")), F.lit(" /  DLA = "),
                 F.coalesce(number, F.lit("null"))))
    return matched.withColumn("qty_match", qty).withColumn("line_match", line)


def classify_shipped_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped against ordered quantity (match, short or over ship) and line-number agreement per match."""
    return classify(_inputs(spark, data_dir)[3]).select(*MATCH_KEYS, "qty_match", "line_match")


def shipment_rules(headers_cols: bool = True):
    header = [
        rules.Rule("SHIPMENT_ID", F.col("shipment_id").isNull(), "Shipment identification is missing"),
        rules.Rule("SHIP_DATE", F.col("ship_date").isNull(), "Ship date is missing"),
        rules.Rule("PARTNER", F.col("partner").isNull(), "Trading partner is missing"),
        rules.Rule("WAREHOUSE", F.col("org_id").isNull(), "Warehouse not found for partner and ship-from location"),
    ]
    fields = [
        rules.Rule("PART", F.col("vendor_part").isNull(), "Vendor part number is missing"),
        rules.Rule("QUANTITY", F.col("ship_qty").isNull(), "Shipped quantity is missing"),
        rules.Rule("UOM", F.col("uom").isNull(), "Unit of measure is missing"),
        rules.Rule("LOT", F.col("lt_reference").isNull(), "Lot is missing"),
    ]
    resolution = [
        rules.Rule("R_WAREHOUSE", F.col("org_id").isNull(), "Warehouse could not be resolved"),
        rules.Rule("ORDER", F.col("header_id").isNull(), "No open sales order for the depositor order number"),
        rules.Rule("DELIVERY_LINE", F.col("delivery_detail_id").isNull(), "No released delivery line for the item"),
        rules.Rule("ITEM", F.col("item_id").isNull(), "Item not found in the warehouse"),
    ]
    return header, fields, resolution


def validate(matched: DataFrame, headers: DataFrame) -> DataFrame:
    """Header and field rules, then resolution rules only when the field rules pass."""
    h = headers.select("doc_id", "shipment_id", "ship_date", "partner")
    x = matched.join(h, "doc_id", "left")
    header, fields, resolution = shipment_rules()
    first = rules.failed_rules([header])
    field_fails = rules.failed_rules([fields])
    second = F.when(F.array_size(field_fails) == 0, rules.failed_rules([resolution])).otherwise(
        F.array().cast("array<string>"))
    fails = F.concat(first, field_fails, second)
    msg = F.concat_ws("", rules.messages([header]), rules.messages([fields]),
                      F.when(F.array_size(field_fails) == 0, rules.messages([resolution])))
    return (x.withColumn("fails", fails)
            .withColumn("error_code", rules.error_code(F.col("fails")))
            .withColumn("error_message", F.when(msg != "", msg)))


def validate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, field and resolution rules per matched shipment line, in tiers, with one error code."""
    _, headers, _, matched = _inputs(spark, data_dir)
    return validate(matched, headers).select(*MATCH_KEYS, "fails", "error_code")


HOLD_MESSAGE = "QUANTITY_MISMATCH_HOLD"


def hold(validated: DataFrame, totals: DataFrame) -> DataFrame:
    """Second tier: hold lines whose shipment total for the item differs from the order."""
    t = totals.select(*KEYS, "item_total", "lot_total")
    x = validated.join(t, KEYS, "left")
    held = (F.col("error_code").isNull() & F.col("item_total").isNotNull() & F.col("ordered_qty").isNotNull()
            & (F.col("item_total") != F.col("ordered_qty"))
            & (F.col("override_flag").isNull() | (F.col("override_flag") == "N")))
    msg = F.concat(F.lit(HOLD_MESSAGE + ": shipped "), F.col("item_total").cast("string"), F.lit(", ordered "),
                   F.col("ordered_qty").cast("string"), F.lit(rules.MESSAGE_SEPARATOR))
    return (x.withColumn("held", F.coalesce(held, F.lit(False)))
            .withColumn("error_code", F.when(F.col("held"), F.lit(rules.MISMATCH_ERROR)).otherwise(F.col("error_code")))
            .withColumn("error_message", F.when(F.col("held"), msg).otherwise(F.col("error_message"))))


def _held(spark: SparkSession, data_dir: str, pending_only: bool = False):
    docs, headers, lines, matched = _inputs(spark, data_dir, pending_only)
    validated = validate(matched, headers)
    return docs, headers, lines, hold(validated, agg.shipped_totals(lines))


def quantity_mismatch_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold valid shipment lines whose shipped total for the item differs from the ordered quantity."""
    _, headers, lines, matched = _inputs(spark, data_dir)
    passed = validate(matched, headers).filter(F.col("error_code").isNull())
    return hold(passed, agg.shipped_totals(lines)).select(*MATCH_KEYS, "item_total", "ordered_qty", "held", "error_code")


def line_rows(matched: DataFrame) -> DataFrame:
    return matched.filter(F.col("delivery_detail_id").isNotNull()).select(
        *KEYS,
        F.col("delivery_detail_id").alias("line_id"),
        F.col("vendor_part").alias("item_number"),
        to_qty(F.col("ship_qty")).alias("quantity"),
        normalize_uom(F.col("uom")).alias("uom"),
        F.col("lt_reference").alias("lot"),
        to_qty(F.col("gross_weight")).alias("gross_weight"),
        to_qty(F.col("net_weight")).alias("net_weight"),
        F.col("ordered_qty").alias("quantity_to_consume"),
        F.lit("AVAILABLE").alias("subinventory"),
    )


def shipment_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment confirmation lines for every matched delivery line: item, quantity, unit, lot and weights."""
    return line_rows(_inputs(spark, data_dir)[3])


def header_rows(headers: DataFrame, as_of: str, source_zone: str) -> DataFrame:
    stamp = F.date_format(as_of_ts(as_of), "yyyyMMddHHmmss")
    shipment = F.concat(F.col("shipment_id"), F.lit("_"), stamp)
    day = F.try_to_timestamp(F.col("ship_date"), F.lit("yyyy-MM-dd"))
    local_midnight = day.cast("timestamp_ntz")
    central = F.convert_timezone(F.lit(source_zone), F.lit(TARGET_ZONE), local_midnight)
    utc_wall = F.convert_timezone(F.lit(source_zone), F.lit("UTC"), local_midnight)
    offset = F.timestamp_diff("SECOND", utc_wall, central)
    ship_date = F.when(day.isNotNull(), F.concat(F.date_format(central, "yyyy-MM-dd'T'HH:mm:ss"), offset_text(offset)))
    return headers.select(
        "doc_id",
        shipment.alias("shipment"),
        shipment.alias("external_reference"),
        shipment.alias("packing_unit"),
        F.coalesce(to_qty(F.col("total_weight")), F.lit(0).cast("decimal(28,6)")).alias("gross_weight"),
        F.lit("LBS").alias("weight_uom"),
        ship_date.alias("ship_date_central"),
        F.lit("CreateAndConfirmShipment").alias("action"),
    )


def shipment_header_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         source_zone: str = "UTC") -> DataFrame:
    """Shipment confirmation headers: stamped ids, gross weight and the ship date rendered in US Central time."""
    return header_rows(shred.shipment_headers(parsed(spark, data_dir, "945")), as_of, source_zone)


def reconcile(lines: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Pair shipped and ordered line numbers per (document, order): one full outer join."""
    shipped = (lines.filter(is_integer_text(F.col("line_sequence")))
               .select("doc_id", "order_number", F.trim("line_sequence").cast("bigint").alias("line_number"))
               .distinct().withColumn("_s", F.lit(True)))
    header = orders.groupBy(F.col("source_order_number").alias("order_number")).agg(F.min("header_id").alias("header_id"))
    wanted = lines.select("doc_id", "order_number").distinct().join(header, "order_number")
    ordered = (wanted.join(order_lines.select("header_id", F.col("line_number").cast("bigint").alias("line_number")),
                           "header_id")
               .select("doc_id", "order_number", "line_number").distinct().withColumn("_o", F.lit(True)))
    j = shipped.join(ordered, ["doc_id", "order_number", "line_number"], "full")
    status = (F.when(F.col("_s") & F.col("_o"), F.lit("MATCHED"))
              .when(F.col("_o"), F.lit("ONLY_ORDERED")).otherwise(F.lit("ONLY_SHIPPED")))
    return j.select("doc_id", "order_number", "line_number", status.alias("status"))


def reconcile_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipped order, shipped and ordered line numbers paired numerically: matched, only ordered, only shipped."""
    lines = shred.shipment_lines(parsed(spark, data_dir, "945"))
    return reconcile(lines, table(spark, data_dir, "sales_orders"), table(spark, data_dir, "sales_lines"))


def summarize(pairs: DataFrame) -> DataFrame:
    n = F.col("line_number").cast("string")
    text = F.concat(F.lit("( F: "), F.when(F.col("status") != "ONLY_SHIPPED", n).otherwise(F.lit("NULL")),
                    F.lit(" -> X: "), F.when(F.col("status") != "ONLY_ORDERED", n).otherwise(F.lit("NULL")), F.lit(")"))
    miss = F.col("status") != "MATCHED"
    g = pairs.groupBy("doc_id", "order_number").agg(
        F.count_if(miss).alias("mismatches"),
        F.array_sort(F.collect_list(F.when(miss, F.struct("line_number", text.alias("t"))))).alias("_p"))
    return g.select("doc_id", "order_number", "mismatches",
                    F.when(F.col("mismatches") > 0, F.array_join(F.transform("_p", lambda p: p["t"]), " ; ")).alias("pairs"))


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipped order: how many line numbers do not pair up, and the unpaired ones as a sorted list."""
    return summarize(reconcile_line_numbers(spark, data_dir))


def hold_report(held: DataFrame) -> DataFrame:
    return (held.filter(F.col("error_code").isNotNull())
            .select("doc_id", "shipment_id", *KEYS[1:], "match_no", "order_number", F.col("vendor_part").alias("item"),
                    "item_total", "ordered_qty", "held", "error_code", "error_message"))


def shipment_hold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped lines on hold or failing validation, with shipped total, ordered quantity and code."""
    return hold_report(_held(spark, data_dir)[3])


def process_shipping_advices(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             source_zone: str = "UTC") -> DataFrame:
    """Pending advices -> confirmation lines with their header rows, holds and errors.

    Every shipment line keeps at least one row: matched lines carry the
    delivery line they confirm, unmatched ones carry their validation errors.  An advice without lines keeps one row.
    """
    docs, headers, lines, held = _held(spark, data_dir, pending_only=True)
    hdr = header_rows(headers, as_of, source_zone)
    rows = held.select(
        *MATCH_KEYS, "header_id", "delivery_detail_id", F.col("vendor_part").alias("item_number"),
        to_qty(F.col("ship_qty")).alias("quantity"), normalize_uom(F.col("uom")).alias("uom"),
        F.col("lt_reference").alias("lot"), to_qty(F.col("gross_weight")).alias("gross_weight"),
        to_qty(F.col("net_weight")).alias("net_weight"), F.col("ordered_qty").alias("quantity_to_consume"),
        "item_total", "held", "error_code", "error_message")
    return rows.join(hdr.withColumnRenamed("gross_weight", "shipment_gross_weight"), "doc_id", "right").withColumn("flag", F.lit("N"))


def resolve_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse of each shipment (ship-from location) and adjustment (first address), 947 with its name."""
    from tradehub.plans.adjustments import with_warehouse
    from tradehub.plans.warehouses import orgs as orgs_of
    o = orgs_of(spark, data_dir)
    s = headers_with_org(shred.shipment_headers(parsed(spark, data_dir, "945")), o).select(
        "doc_id", F.lit("945").alias("doc_type"), "org_id", F.lit(None).cast("string").alias("org_name"))
    adj = parsed(spark, data_dir, "947").select(
        "doc_id", F.col("doc.Header.HeaderOrder.TradingPartnerId").alias("partner"),
        F.try_element_at(F.col("doc.Header.Address"), F.lit(1))["AddressLocationNumber"].alias("location"))
    a = with_warehouse(adj, o).select("doc_id", F.lit("947").alias("doc_type"), "org_id", "org_name")
    return s.unionByName(a)
