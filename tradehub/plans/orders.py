"""850 purchase orders: shredding, resolution, validation and order rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradehub.functions.columns import (ORDER_UOM_MAP, concat_skip_nulls, first_where, normalize_uom, to_qty)
from tradehub.operators import aggregate as agg
from tradehub.operators import lookup as lk
from tradehub.operators import rules
from tradehub.operators import shred
from tradehub.plans.common import DEFAULT_AS_OF, DEFAULT_RUN_ID, as_of_ts, parsed, raw_documents
from tradehub.sources.store import publish
from tradehub.sources.tables import table

PENDING = ("N", "R")


def shred_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parseable purchase order with header fields, locations and summary."""
    return shred.order_headers(parsed(spark, data_dir, "850"))


def shred_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line, numbered by position."""
    return shred.order_lines(parsed(spark, data_dir, "850")).drop("charges")


def pivot_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship, arrival, latest and earliest requested dates of each order."""
    docs = parsed(spark, data_dir, "850")
    return docs.select("doc_id", *agg.pivot_dates(F.col("doc.Header.Dates")))


def concat_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's header references as one text: qualifier_id pairs in document order, joined by ' / '."""
    docs = parsed(spark, data_dir, "850")
    return docs.select("doc_id", agg.concat_references(F.col("doc.Header.References")).alias("references"))


def concat_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's charges and allowances as one text: amount, percent and rate of each, in order."""
    lines = shred.order_lines(parsed(spark, data_dir, "850"))
    return (lines.filter(F.col("charge_count") > 0)
            .select("doc_id", "line_number", agg.concat_charges(F.col("charges")).alias("charges")))


def _is_role(role: str):
    return lambda a: a["AddressTypeCode"] == role


def attach_by_qualifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """First address of each role ST, BT and SF, one column group per role."""
    addr = F.col("doc.Header.Address")
    cols = []
    for role in ("ST", "BT", "SF"):
        hit = first_where(addr, _is_role(role))
        cols += [hit["AddressLocationNumber"].alias(f"{role.lower()}_location"),
                 hit["AddressName"].alias(f"{role.lower()}_name")]
    return parsed(spark, data_dir, "850").select("doc_id", *cols)


def order_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-order header rows with the integration's constants."""
    h = shred.order_headers(parsed(spark, data_dir, "850"))
    return h.select(
        "doc_id", "partner", "po_number",
        concat_skip_nulls(F.col("partner"), F.col("po_number")).alias("transaction_id"),
        F.col("po_date").alias("ordered_date"),
        F.col("po_date").alias("pricing_date"),
        F.col("st_location").alias("department_number"),
        F.lit("EDI").alias("source"),
        F.lit("USD").alias("currency"),
        F.lit("EDI_ORDER").alias("order_type"),
        F.lit(True).alias("submitted"),
        F.lit(False).alias("freeze_price"),
        F.lit(False).alias("freeze_shipping"),
        F.lit(False).alias("partial_ship_allowed"),
    )


def order_line_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales-order line rows: ids from PO, run stamp (mmss) and line number."""
    docs = parsed(spark, data_dir, "850").withColumn("po_number", F.col("doc.Header.OrderHeader.PurchaseOrderNumber"))
    lines = shred.order_lines(docs, keep=("po_number",))
    stamp = F.date_format(as_of_ts(as_of), "mmss")
    line_id = concat_skip_nulls(F.col("po_number"), stamp, F.col("line_number").cast("string"))
    return lines.select(
        "doc_id", "line_number",
        line_id.alias("line_id"),
        line_id.alias("schedule_id"),
        F.lit("1").alias("schedule_number"),
        F.lit("ORDER").alias("category"),
        "buyer_part", "package_code", "gtin",
        F.col("upc_case").alias("upc"),
        "price",
        to_qty(F.col("order_qty")).alias("quantity"),
        normalize_uom(F.col("uom"), ORDER_UOM_MAP).alias("uom"),
    )


NO_DATES_MESSAGE = "No requested ship, arrival, latest or earliest date"
NO_TRANSACTION_MESSAGE = "Trading partner and purchase order number are both missing"


def validate_order_headers(docs: DataFrame) -> DataFrame:
    dates = agg.pivot_dates(F.col("doc.Header.Dates"))
    oh = F.col("doc.Header.OrderHeader")
    x = docs.select("doc_id", concat_skip_nulls(oh["TradingPartnerId"], oh["PurchaseOrderNumber"]).alias("transaction_id"),
                    *dates)
    no_dates = F.coalesce(*[F.col(c) for c in agg.DATE_GROUPS]).isNull()
    no_tid = F.col("transaction_id").isNull()
    msg = F.when(no_tid, F.lit(NO_TRANSACTION_MESSAGE + rules.MESSAGE_SEPARATOR)).otherwise(
        rules.messages([[rules.Rule("NO_DATES", no_dates, NO_DATES_MESSAGE)]]))
    return x.select(
        "doc_id",
        F.when(no_dates | no_tid, F.lit(rules.PRE_VALIDATION_ERROR)).alias("error_code"),
        msg.alias("error_message"),
        no_dates.alias("no_dates"),
        no_tid.alias("no_transaction_id"),
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders with no requested date or no transaction id; rows are kept."""
    return validate_order_headers(parsed(spark, data_dir, "850"))


def _keyed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = parsed(spark, data_dir, "850")
    oh = F.col("doc.Header.OrderHeader")
    return (docs.withColumn("partner", oh["TradingPartnerId"]).withColumn("po_number", oh["PurchaseOrderNumber"])
            .filter(F.col("partner").isNotNull() & F.col("po_number").isNotNull()))


def latest_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest pending order per (partner, PO number).

    A grouped max over (created_at, doc_id) combines map-side, so a partner
    sending a large share of documents does not pile up in one task.
    """
    x = _keyed_orders(spark, data_dir).filter(F.col("flag").isin(*PENDING))
    return (x.groupBy("partner", "po_number")
            .agg(F.max(F.struct("created_at", "doc_id")).alias("w"), F.count("*").alias("versions"))
            .select("partner", "po_number", F.col("w.doc_id").alias("doc_id"), F.col("w.created_at").alias("created_at"),
                    "versions"))


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest pending line per (partner, PO number, line number), chosen apart from the header."""
    x = _keyed_orders(spark, data_dir).filter(F.col("flag").isin(*PENDING))
    lines = shred.order_lines(x, keep=("partner", "po_number", "created_at"))
    return (lines.groupBy("partner", "po_number", "line_number")
            .agg(F.max(F.struct("created_at", "doc_id", "vendor_part", "order_qty")).alias("w"))
            .select("partner", "po_number", "line_number", F.col("w.doc_id").alias("doc_id"),
                    F.col("w.vendor_part").alias("vendor_part"), F.col("w.order_qty").alias("order_qty")))


def supersede(orders: DataFrame) -> DataFrame:
    """Older versions of an order in N or P become D; the newest and settled rows stay."""
    win = (orders.groupBy("partner", "po_number")
           .agg(F.max(F.struct("created_at", "doc_id")).alias("w"))
           .select("partner", "po_number", F.col("w.doc_id").alias("winner")))
    x = orders.join(win, ["partner", "po_number"])
    new = F.when((F.col("doc_id") != F.col("winner")) & F.col("flag").isin("N", "P"), F.lit("D")).otherwise(F.col("flag"))
    return x.select("doc_id", "partner", "po_number", F.col("flag").alias("old_flag"), new.alias("new_flag"))


def supersede_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older pending versions of each purchase order become discarded when a newer one exists."""
    return supersede(_keyed_orders(spark, data_dir))


def requeue_failed_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Failed orders of the last ``days`` calendar days go back to R (errors cleared)."""
    from tradehub.operators.state import requeue_recent
    raw = raw_documents(spark, data_dir).filter((F.col("doc_type") == "850") & (F.col("flag") == "E"))
    decided = requeue_recent(raw, as_of, days)
    # The new staging state (R, errors cleared) and the interface rows discarded (D) are written
    # as one versioned table; the report is read back from it.
    changes = publish(spark, "order_requeue", decided.select(
        "doc_id", "age_days", "requeued", F.col("new_flag").alias("staging_flag"),
        F.col("new_error_code").alias("staging_error_code"), F.col("new_error_message").alias("staging_error_message"),
        F.col("interface_flag")), data_dir)
    return changes.select("doc_id", "age_days", "requeued")


# Order retry stated in SQL (default as-of time, 30 days), for the tests.
REQUEUE_FAILED_ORDERS_SQL = """
SELECT doc_id,
       CAST(date_diff('day', CAST(created_at AS DATE), DATE '2024-07-01') AS INTEGER) AS age_days,
       date_diff('day', CAST(created_at AS DATE), DATE '2024-07-01') <= 30 AS requeued
FROM edi_documents
WHERE doc_type = '850' AND flag = 'E'
"""


def order_intake_report(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """New orders of one run with partner, PO number and customer name (no site needed)."""
    docs = parsed(spark, data_dir, "850").filter((F.col("run_id") == run_id) & (F.col("flag") == "N"))
    oh = F.col("doc.Header.OrderHeader")
    x = docs.select("doc_id", "file_name", oh["TradingPartnerId"].alias("partner"),
                    oh["PurchaseOrderNumber"].alias("po_number"))
    names = (table(spark, data_dir, "customer_accounts").filter(F.col("partner_code").isNotNull())
             .groupBy("partner_code").agg(F.min_by("party_name", "account_id").alias("customer_name")))
    return x.join(names, x["partner"] == names["partner_code"], "left").select(
        "doc_id", "file_name", "partner", "po_number", "customer_name")


# ---------------------------------------------------------------- master-data resolution

def _accounts(spark, data_dir):
    return table(spark, data_dir, "customer_accounts").filter(F.col("partner_code").isNotNull())


def customer_lookup(accounts: DataFrame, sites: DataFrame) -> DataFrame:
    """Per partner code: party of the first account with a ship-to site, account number of a bill-to one."""
    ship = sites.filter(F.col("ship_to_flag").isin("P", "Y")).select("account_id").distinct()
    bill = sites.filter(F.col("site_use_code") == "BILL_TO").select("account_id").distinct()
    party = (accounts.join(ship, "account_id", "left_semi").groupBy("partner_code")
             .agg(F.min_by(F.struct("party_number", "party_name"), "account_id").alias("p")))
    acct = (accounts.join(bill, "account_id", "left_semi").groupBy("partner_code")
            .agg(F.min("account_number").alias("account_number")))
    return (party.join(acct, "partner_code", "full")
            .select("partner_code", F.col("p.party_number").alias("party_number"),
                    F.col("p.party_name").alias("party_name"), "account_number"))


def resolve_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer of each order: partner -> account -> party."""
    h = shred.order_headers(parsed(spark, data_dir, "850")).select("doc_id", "partner")
    cust = customer_lookup(_accounts(spark, data_dir), table(spark, data_dir, "customer_sites"))
    return h.join(cust, h["partner"] == cust["partner_code"], "left").select(
        "doc_id", "partner", "party_number", "party_name", "account_number")


def _vendor_suffix(refs):
    return first_where(refs, lambda r: r["Description"] == "BUYER VENDOR SUFFIX", "ReferenceID")


def ship_to_lookup(accounts: DataFrame, sites: DataFrame, lookups: DataFrame) -> DataFrame:
    """Lookup table for the ship-to tiers: location keys and partner SHIP_TO codes -> party site."""
    site_of_number = sites.groupBy("site_number").agg(F.min("party_site_id").alias("party_site_id"))
    mapped = (lookups.filter(F.col("lookup_type") == "MULTI_LOCATION")
              .groupBy("match_key").agg(F.min("site_number").alias("site_number"))
              .join(site_of_number, "site_number"))
    by_location = lk.reduce_lookup(mapped, lk.key("L", F.col("match_key")), F.col("party_site_id"))
    partner_sites = (sites.filter(F.col("site_use_code") == "SHIP_TO")
                     .join(accounts.select("account_id", "partner_code"), "account_id"))
    by_partner = lk.reduce_lookup(partner_sites, lk.key("P", F.col("partner_code"), F.col("location_code")),
                                  F.col("party_site_id"))
    return by_location.unionByName(by_partner)


def resolve_ship_to(headers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Five tiers (five key shapes) resolved with one probe join; tier 5 tries BS, then BY."""
    loc = F.coalesce(F.col("st_location"), F.col("bs_location"), F.col("by_location"))
    vendor3 = F.when(F.length("vendor") >= 3, F.substring("vendor", -3, 3))
    tiers = [
        (10, lk.key("L", F.concat(loc, F.col("sfx")))),
        (20, lk.key("L", F.concat(loc, vendor3))),
        (30, lk.key("L", loc)),
        (40, lk.key("P", F.col("partner"), F.col("st_location"))),
        (50, lk.key("P", F.col("partner"), F.col("bs_location"))),
        (51, lk.key("P", F.col("partner"), F.col("by_location"))),
    ]
    r = lk.resolve_first(headers, ["doc_id"], tiers, lookup, "ship_to_site_id", "tier")
    return r.withColumn("tier", (F.col("tier") / 10).cast("int"))


def resolve_ship_to_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship-to party site of each order through five lookup tiers, with the tier that answered."""
    docs = parsed(spark, data_dir, "850", reuse=True)
    h = shred.order_headers(docs).join(
        docs.select("doc_id", _vendor_suffix(F.col("doc.Header.References")).alias("sfx")), "doc_id")
    lookup = ship_to_lookup(_accounts(spark, data_dir), table(spark, data_dir, "customer_sites"),
                            table(spark, data_dir, "location_lookups"))
    return resolve_ship_to(h, lookup).select("doc_id", "ship_to_site_id", "tier")


def bill_to_lookup(accounts: DataFrame, sites: DataFrame) -> DataFrame:
    bill = (sites.filter(F.col("site_use_code") == "BILL_TO")
            .join(accounts.select("account_id", "partner_code"), "account_id"))
    by_location = lk.reduce_lookup(bill, lk.key("B", F.col("partner_code"), F.col("location_code")), F.col("site_use_id"))
    any_coded = lk.reduce_lookup(bill.filter(F.col("location_code").isNotNull()), lk.key("A", F.col("partner_code")),
                                 F.col("site_use_id"))
    return by_location.unionByName(any_coded)


def resolve_bill_to(headers: DataFrame, lookup: DataFrame) -> DataFrame:
    tiers = [(1, lk.key("B", F.col("partner"), F.col("bt_location"))), (2, lk.key("A", F.col("partner")))]
    return lk.resolve_first(headers, ["doc_id"], tiers, lookup, "bill_to_site_use_id", "tier")


def resolve_bill_to_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill-to site use of each order: by bill-to location, else any coded bill-to site of the partner."""
    h = shred.order_headers(parsed(spark, data_dir, "850"))
    lookup = bill_to_lookup(_accounts(spark, data_dir), table(spark, data_dir, "customer_sites"))
    return resolve_bill_to(h, lookup).select("doc_id", "bill_to_site_use_id", "tier")


def item_lookup(items: DataFrame, xrefs: DataFrame, accounts: DataFrame, sites: DataFrame) -> DataFrame:
    """All item tiers' keys -> item number, one row per key."""
    number_of = items.groupBy("item_id").agg(F.min("item_number").alias("item_number"))
    by_number = lk.reduce_lookup(items, lk.key("N", F.col("item_number")), F.col("item_number"))
    x = xrefs.join(number_of, "item_id")
    by_type = lk.reduce_lookup(x, lk.key("T", F.col("sub_type"), F.col("cross_reference")), F.col("item_number"))
    shippable = accounts.join(sites.filter(F.col("site_use_code") == "SHIP_TO").select("account_id").distinct(),
                              "account_id", "left_semi").select("partner_code", "party_id").distinct()
    own = x.filter(F.col("sub_type") == "CUSTOMER_ITEM").join(shippable, "party_id")
    by_partner = lk.reduce_lookup(own, lk.key("C", F.col("partner_code"), F.col("cross_reference")), F.col("item_number"))
    return by_number.unionByName(by_type).unionByName(by_partner)


def resolve_items(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    tiers = [
        (1, lk.key("N", F.col("vendor_part"))),
        (2, lk.key("C", F.col("partner"), F.col("buyer_part"))),
        (3, lk.key("T", F.lit("GTIN"), F.col("gtin"))),
        (4, lk.key("T", F.lit("UPC"), F.col("upc_case"))),
        (5, lk.key("T", F.lit("UPC"), F.col("package_code"))),
        (6, lk.key("T", F.lit("CUSTOMER_ITEM"), F.col("upc_case"))),
        (7, lk.key("T", F.lit("CUSTOMER_ITEM"), F.col("package_code"))),
        (8, lk.key("T", F.lit("CUSTOMER_ITEM"), F.col("gtin"))),
    ]
    r = lk.resolve_first(lines, ["doc_id", "line_number"], tiers, lookup, "item_number", "tier")
    default = F.coalesce(F.col("vendor_part"), F.col("buyer_part"))
    return (r.withColumn("tier", F.coalesce(F.col("tier"), F.lit(0)).cast("int"))
            .withColumn("item_number", F.coalesce(F.col("item_number"), default)))


def resolve_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item number of each order line through eight cross-reference tiers, defaulting to the part numbers."""
    docs = parsed(spark, data_dir, "850").withColumn("partner", F.col("doc.Header.OrderHeader.TradingPartnerId"))
    lines = shred.order_lines(docs, keep=("partner",))
    lookup = item_lookup(table(spark, data_dir, "inv_items"), table(spark, data_dir, "item_xrefs"),
                         _accounts(spark, data_dir), table(spark, data_dir, "customer_sites"))
    return resolve_items(lines, lookup).select("doc_id", "line_number", "item_number", "tier")


def without_older(docs: DataFrame, versions: DataFrame) -> DataFrame:
    """Purchase orders of which no newer version has landed."""
    newest = versions.groupBy("doc_key").agg(F.max(F.struct("created_at", "doc_id")).alias("w")).select(
        "doc_key", F.col("w.doc_id").alias("newest"))
    older = versions.join(newest, "doc_key").filter(F.col("doc_id") != F.col("newest")).select("doc_id")
    return docs.join(older, "doc_id", "left_anti")


def process_orders(docs: DataFrame, accounts: DataFrame, sites: DataFrame, lookups: DataFrame, items: DataFrame,
                   xrefs: DataFrame, as_of: str, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pending purchase orders -> resolved, validated (header rows, line rows).

    ``versions`` has (doc_key, doc_id, created_at) of all purchase orders, done ones too.  Only the newest version of an
    order is processed, so an old one doesn't return once its successor is done.  Header and lines are all taken from
    the same document.
    """
    oh = F.col("doc.Header.OrderHeader")
    keyed = docs.withColumn("partner", oh["TradingPartnerId"]).withColumn("po_number", oh["PurchaseOrderNumber"])
    pending = keyed.filter(F.col("flag").isin(*PENDING))
    winners = without_older(pending, versions)

    headers = shred.order_headers(winners)
    extra = winners.select(
        "doc_id", "file_name", "run_id",
        *agg.pivot_dates(F.col("doc.Header.Dates")),
        agg.concat_references(F.col("doc.Header.References")).alias("references"),
        _vendor_suffix(F.col("doc.Header.References")).alias("sfx"),
    )
    h = headers.join(extra, "doc_id")
    cust = customer_lookup(accounts, sites)
    h = h.join(cust, h["partner"] == cust["partner_code"], "left").drop("partner_code")
    h = resolve_ship_to(h, ship_to_lookup(accounts, sites, lookups)).withColumnRenamed("tier", "ship_to_tier")
    h = resolve_bill_to(h, bill_to_lookup(accounts, sites)).withColumnRenamed("tier", "bill_to_tier")
    checks = validate_order_headers(winners).select("doc_id", "error_code", "error_message")
    header_rows = h.join(checks, "doc_id").select(
        "*",
        concat_skip_nulls(F.col("partner"), F.col("po_number")).alias("transaction_id"),
        F.col("po_date").alias("ordered_date"),
        F.col("po_date").alias("pricing_date"),
        F.col("st_location").alias("department_number"),
        F.lit("EDI").alias("source"), F.lit("USD").alias("currency"), F.lit("EDI_ORDER").alias("order_type"),
        F.lit(True).alias("submitted"), F.lit(False).alias("freeze_price"), F.lit(False).alias("freeze_shipping"),
        F.lit(False).alias("partial_ship_allowed"), F.lit("N").alias("flag"),
    ).drop("sfx")

    lines = shred.order_lines(winners.withColumn("partner", oh["TradingPartnerId"])
                              .withColumn("po_number", oh["PurchaseOrderNumber"]), keep=("partner", "po_number"))
    lines = resolve_items(lines, item_lookup(items, xrefs, accounts, sites)).withColumnRenamed("tier", "item_tier")
    stamp = F.date_format(as_of_ts(as_of), "mmss")
    line_id = concat_skip_nulls(F.col("po_number"), stamp, F.col("line_number").cast("string"))
    line_rows = lines.select(
        "doc_id", "line_number", "line_sequence",
        line_id.alias("line_id"), line_id.alias("schedule_id"), F.lit("1").alias("schedule_number"),
        F.lit("ORDER").alias("category"), "item_number", "item_tier", "buyer_part", "vendor_part", "package_code", "gtin",
        F.col("upc_case").alias("upc"), "price", to_qty(F.col("order_qty")).alias("quantity"),
        normalize_uom(F.col("uom"), ORDER_UOM_MAP).alias("uom"),
        agg.concat_charges(F.col("charges")).alias("charges"), "description", F.lit("N").alias("flag"),
    )
    return header_rows, line_rows


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_key, doc_id, created_at) of every purchase order with a partner and a number, whatever its state."""
    from tradehub.plans.acks import business_keys
    return business_keys(raw_documents(spark, data_dir).filter(F.col("doc_type") == "850")).select("doc_key", "doc_id", "created_at")


def process_purchase_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pending orders -> one row per order line with its resolved, validated header.

    Orders without lines keep one row with NULL line fields.
    """
    headers, lines = process_orders(
        parsed(spark, data_dir, "850", flags=PENDING, reuse=True), _accounts(spark, data_dir), table(spark, data_dir, "customer_sites"),
        table(spark, data_dir, "location_lookups"), table(spark, data_dir, "inv_items"),
        table(spark, data_dir, "item_xrefs"), as_of, order_versions(spark, data_dir))
    h = headers.select(
        "doc_id", "transaction_id", "partner", "po_number", "ordered_date", "department_number", "party_number",
        "party_name", "account_number", "ship_to_site_id", "ship_to_tier", "bill_to_site_use_id", "bill_to_tier",
        "ship_date", "arrival_date", "latest_date", "earliest_date", "references", "source", "currency", "order_type",
        F.col("error_code").alias("header_error_code"), F.col("error_message").alias("header_error_message"))
    return h.join(lines.drop("flag"), "doc_id", "left").withColumn("flag", F.lit("N"))


REVISED = ("vendor_part", "order_qty", "uom", "price")


def _differs(field: str):
    old, new = F.col(f"old.{field}"), F.col(f"new.{field}")
    if field == "uom":
        return ~normalize_uom(old, ORDER_UOM_MAP).eqNullSafe(normalize_uom(new, ORDER_UOM_MAP))
    if field == "vendor_part":
        return ~old.eqNullSafe(new)
    return ~F.coalesce(to_qty(old) == to_qty(new), old.eqNullSafe(new))


def order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that a resent purchase order adds, removes or changes against its previous version.

    The documents of one partner and PO number are its versions by landing time.  Every line goes to its own version as
    the new side and to the next one as the old side, so one grouping pairs them.  Quantities and prices compare as
    numbers where both are, units after mapping.
    """
    docs = parsed(spark, data_dir, "850", reuse=True)
    header = F.col("doc.Header.OrderHeader")
    keys = docs.select("doc_id", "created_at", header["TradingPartnerId"].alias("partner"),
                       header["PurchaseOrderNumber"].alias("po_number")).dropna(subset=["partner", "po_number"])
    order = Window.partitionBy("partner", "po_number").orderBy("created_at", "doc_id")
    versions = keys.withColumn("version", F.row_number().over(order)).withColumn("versions", F.count("*").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).filter("versions > 1")
    lines = shred.order_lines(docs).select("doc_id", "line_number", F.struct(*REVISED).alias("line"))
    sides = F.array(F.struct(F.col("version"), F.lit(True).alias("is_new")),
                    F.struct((F.col("version") + 1).alias("version"), F.lit(False).alias("is_new")))
    x = (lines.join(versions, "doc_id").select("partner", "po_number", "versions", "line_number", "line", F.explode(sides).alias("side"))
         .filter("side.version between 2 and versions"))
    pairs = x.groupBy("partner", "po_number", F.col("side.version").alias("version"), "line_number").agg(
        F.max(F.when(~F.col("side.is_new"), F.col("line"))).alias("old"), F.max(F.when(F.col("side.is_new"), F.col("line"))).alias("new"))
    change = (F.when(F.col("old").isNull(), F.lit("ADDED")).when(F.col("new").isNull(), F.lit("REMOVED"))
              .when(reduce(or_, map(_differs, REVISED)), F.lit("CHANGED")))
    names = {"part": "vendor_part", "qty": "order_qty", "uom": "uom", "price": "price"}
    return pairs.withColumn("change", change).filter("change is not null").select(
        "partner", "po_number", F.col("version").cast("int").alias("version"), "line_number", "change",
        *[F.col(f"{side}.{field}").alias(f"{side}_{short}") for short, field in names.items() for side in ("old", "new")])
