"""Document parsing, quarantine and shredding (one row per repeating element).

One ``from_xml`` call per document turns the text into a typed tree; sections
are then flattened with ``posexplode`` so each row carries its ancestors' keys
(``doc_id`` plus 1-based positions).  Everything stays a narrow, per-row map:
no shuffle is needed to shred, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradehub.functions.columns import first_where
from tradehub.operators.doc_schemas import CORRUPT, ROOTS, schema_for

MSG_NOT_WELL_FORMED = "XML cannot be parsed"
MSG_BAD_STRUCTURE = "Error when parsing the XML"
MESSAGE_LIMIT = 4000

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "nullValue": "",
    "ignoreSurroundingSpaces": "false",
}

# What may stand before and after the root element: blanks, comments and instructions, and a DOCTYPE before it.
_MISC = r"\s|<!--[\s\S]*?-->|<\?[\s\S]*?\?>"
_ROOT_PATTERN = (r"^\x{FEFF}?(?:" + _MISC + r"|<!DOCTYPE[^\[>]*(?:\[[^\]]*\]\s*)?>)*+<([A-Za-z_][\w.:-]*)")

_WELL_FORMED_SCHEMA = T.StructType([T.StructField("_none", T.StringType()),
                                    T.StructField(CORRUPT, T.StringType())])


def root_element(xml: Column) -> Column:
    return F.regexp_extract(xml, _ROOT_PATTERN, 1)


def ends_with_root(xml: Column, root: Column) -> Column:
    """Whether only blanks, comments and instructions follow the root element's end.

    The parser stops there, so a second root, a stray end tag or other text after it goes unseen by it.  The root's end is
    its name's last end tag; elements of that name inside it must all be closed before.
    """
    plain = F.when(F.instr(xml, "<!--") + F.instr(xml, "<![CDATA[") > 0,
                   F.regexp_replace(xml, r"<!--[\s\S]*?-->|<!\[CDATA\[[\s\S]*?\]\]>", " ")).otherwise(xml)
    start = F.concat(F.lit(r"<\Q"), root, F.lit(r"\E(?:\s(?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)?(?<!/)>"))
    alone = F.regexp_extract(plain, r"^[\s\S]*?<[A-Za-z_](?:[^<>\"'/]|/(?!>)|\"[^\"]*+\"|'[^']*+')*+/>([\s\S]*)$", 1)

    def closed(pieces: Column) -> Column:
        ends = F.size(pieces) - 1
        rest = F.when(ends > 0, F.element_at(pieces, -1)).otherwise(alone)
        inner = F.slice(pieces, F.lit(2), F.greatest(ends - 1, F.lit(0)))
        unclosed = F.aggregate(inner, F.regexp_count(F.get(pieces, F.lit(0)), start), lambda left, piece: F.when(
            left > 1, left - 1 + F.regexp_count(piece, start)).otherwise(0))
        return ((F.length(F.regexp_replace(rest, r"\s+|<\?[\s\S]*?\?>", "")) == 0)
                & F.when(ends > 1, unclosed == 1).otherwise(True))

    # The pieces are an element of an array, so they are split once and not for each use.
    pieces = F.split(plain, F.concat(F.lit(r"</\Q"), root, F.lit(r"\E\s*>")))
    return F.get(F.transform(F.array(pieces), closed), F.lit(0))


def _verdict(corrupt: Column, xml: Column, doc_type: Column) -> tuple[Column, Column]:
    expected = F.create_map(*[F.lit(x) for kv in ROOTS.items() for x in kv])[doc_type]
    root = root_element(xml)
    bad_text = corrupt.isNotNull() | ~ends_with_root(xml, root)
    ok = ~bad_text & (root == expected) & expected.isNotNull()
    msg = (F.when(bad_text, F.lit(MSG_NOT_WELL_FORMED))
           .when(~ok, F.lit(MSG_BAD_STRUCTURE)))
    return ok, msg


def check_documents(raw: DataFrame) -> DataFrame:
    """Judge every document: well-formed, and rooted where its type says.

    Adds ``ok`` and ``error_message``; all or nothing per document.
    """
    # As in parse_documents, the one-element explode keeps later filters from parsing again.
    parsed = raw.select("*", F.explode(F.array(F.from_xml(F.col("xml"), _WELL_FORMED_SCHEMA, XML_OPTIONS))).alias("_tree"))
    ok, msg = _verdict(F.col("_tree")[CORRUPT], F.col("xml"), F.col("doc_type"))
    return parsed.withColumns({"ok": ok, "error_message": F.substring(msg, 1, MESSAGE_LIMIT)}).drop("_tree")


def parse_documents(raw: DataFrame, doc_type: str) -> DataFrame:
    """Documents of one type with their parsed tree in ``doc`` plus the verdict.

    The tree comes out of a one-element ``explode``: the optimizer keeps a
    filter on a generated column above the generator, so the "parseable"
    filter and the field reads share one parse.  A plain projection would let
    the filter inline ``from_xml`` and push it to the scan, parsing each
    document twice.
    """
    docs = raw.filter(F.col("doc_type") == doc_type)
    docs = docs.select("*", F.explode(F.array(F.from_xml(F.col("xml"), schema_for(doc_type), XML_OPTIONS)))
                       .alias("doc"))
    ok, msg = _verdict(F.col("doc")[CORRUPT], F.col("xml"), F.col("doc_type"))
    return docs.withColumn("ok", ok).withColumn("error_message", msg)


def parseable(raw: DataFrame, doc_type: str) -> DataFrame:
    """Only documents that parse: ``doc_id`` and the tree (plus landing columns)."""
    return (parse_documents(raw, doc_type).filter("ok")
            .select("doc_id", "file_name", "flag", "run_id", "created_at", *set(raw.columns) & {"nested_lots"}, "doc"))


# Header fields that name a document's partner and business key, per type.
HEADER_KEY_PATHS = {
    "850": {"partner": ("Header", "OrderHeader", "TradingPartnerId"),
            "po_number": ("Header", "OrderHeader", "PurchaseOrderNumber")},
    "944": {"partner": ("Header", "HeaderDetail", "TradingPartnerId"),
            "shipment_id": ("Header", "HeaderDetail", "ShipmentIdentification")},
    "945": {"partner": ("Header", "ShipmentHeader", "TradingPartnerId"),
            "shipment_id": ("Header", "ShipmentHeader", "ShipmentIdentification")},
    "947": {"partner": ("Header", "HeaderOrder", "TradingPartnerId"),
            "document_id": ("Header", "HeaderOrder", "DocumentId")},
}


def _schema_of_paths(paths) -> T.StructType:
    tree: dict = {}
    for path in paths:
        node = tree
        for name in path[:-1]:
            node = node.setdefault(name, {})
        node[path[-1]] = None

    def build(node: dict) -> T.StructType:
        return T.StructType([T.StructField(k, T.StringType() if v is None else build(v)) for k, v in node.items()])
    return build(tree)


def header_keys(raw: DataFrame) -> DataFrame:
    """Every document with ``ok`` (parseable) and its header key fields, from one light parse.

    One ``from_xml`` per document with a schema holding only the partner and
    key fields of all four types, so no full tree is built.  Adds ``ok``,
    ``partner`` and ``business_key`` (850: partner '|' PO number; 944 and 945:
    shipment id; 947: document id), NULL when the document does not parse.
    """
    paths = [p for fields in HEADER_KEY_PATHS.values() for p in fields.values()]
    schema = _schema_of_paths(paths)
    schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    x = raw.select("*", F.explode(F.array(F.from_xml(F.col("xml"), schema, XML_OPTIONS))).alias("_h"))
    ok, _ = _verdict(F.col("_h")[CORRUPT], F.col("xml"), F.col("doc_type"))

    def at(path):
        c = F.col("_h")
        for name in path:
            c = c[name]
        return c
    partner, key = None, None
    for t, fields in HEADER_KEY_PATHS.items():
        others = [at(p) for n, p in fields.items() if n != "partner"]
        k = (F.when(at(fields["partner"]).isNotNull() & others[0].isNotNull(),
                    F.concat_ws("|", at(fields["partner"]), others[0])) if t == "850" else others[0])
        cond = F.col("doc_type") == t
        partner = F.when(cond, at(fields["partner"])) if partner is None else partner.when(cond, at(fields["partner"]))
        key = F.when(cond, k) if key is None else key.when(cond, k)
    return x.select(*raw.columns, ok.alias("ok"), F.when(ok, partner).alias("partner"),
                    F.when(ok, key).alias("business_key"))


def _size(arr: Column) -> Column:
    return F.coalesce(F.array_size(arr), F.lit(0)).cast("int")


def _first_addr(addresses: Column, role: str, field: str = "AddressLocationNumber") -> Column:
    return first_where(addresses, lambda a: a["AddressTypeCode"] == role, field)


def _first_ref(refs: Column, qual: str = "LT") -> Column:
    return first_where(refs, lambda r: r["ReferenceQual"] == qual, "ReferenceID")


# ---------------------------------------------------------------- 850 orders

def order_headers(docs: DataFrame) -> DataFrame:
    """One row per parseable purchase order: OrderHeader fields, locations, summary."""
    h = F.col("doc.Header")
    oh = h["OrderHeader"]
    return docs.select(
        "doc_id",
        oh["TradingPartnerId"].alias("partner"),
        oh["PurchaseOrderNumber"].alias("po_number"),
        oh["TsetPurposeCode"].alias("purpose_code"),
        oh["PurchaseOrderDate"].alias("po_date"),
        oh["Vendor"].alias("vendor"),
        oh["Department"].alias("department"),
        _first_addr(h["Address"], "ST").alias("st_location"),
        _first_addr(h["Address"], "BT").alias("bt_location"),
        _first_addr(h["Address"], "BS").alias("bs_location"),
        _first_addr(h["Address"], "BY").alias("by_location"),
        F.col("doc.Summary.TotalAmount").alias("total_amount"),
        F.col("doc.Summary.TotalLineItemNumber").alias("total_lines"),
        _size(F.col("doc.LineItem")).alias("line_count"),
    )


def order_lines(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per LineItem; ``line_number`` is its 1-based position."""
    x = docs.select("doc_id", *keep, F.posexplode("doc.LineItem").alias("pos", "li"))
    ol = F.col("li.OrderLine")
    return x.select(
        "doc_id", *keep,
        (F.col("pos") + 1).cast("int").alias("line_number"),
        ol["LineSequenceNumber"].alias("line_sequence"),
        ol["BuyerPartNumber"].alias("buyer_part"),
        ol["VendorPartNumber"].alias("vendor_part"),
        ol["GTIN"].alias("gtin"),
        ol["UPCCaseCode"].alias("upc_case"),
        ol["ConsumerPackageCode"].alias("package_code"),
        ol["OrderQty"].alias("order_qty"),
        ol["OrderQtyUOM"].alias("uom"),
        ol["PurchasePrice"].alias("price"),
        F.try_element_at(F.col("li.ProductOrItemDescription"), F.lit(1))["ProductDescription"].alias("description"),
        _size(F.col("li.ChargesAllowances")).alias("charge_count"),
        F.col("li.ChargesAllowances").alias("charges"),
    )


# ---------------------------------------------------------------- 944 receipts

def receipt_headers(docs: DataFrame) -> DataFrame:
    h = F.col("doc.Header")
    levels = F.coalesce(F.col("doc.OrderLevel"), F.array())
    direct = F.aggregate(levels, F.lit(0), lambda acc, o: acc + F.coalesce(F.array_size(o["LineItem"]), F.lit(0)))
    packed = F.aggregate(
        levels, F.lit(0),
        lambda acc, o: acc + F.aggregate(F.coalesce(o["OrderPack"], F.array()), F.lit(0),
                                         lambda a2, p: a2 + F.coalesce(F.array_size(p["LineItem"]), F.lit(0))))
    return docs.select(
        "doc_id",
        h["HeaderDetail"]["TradingPartnerId"].alias("partner"),
        h["HeaderDetail"]["ShipmentIdentification"].alias("shipment_id"),
        first_where(h["Dates"], lambda d: d["DateTimeQualifier"] == "02", "Date").alias("date_02"),
        _first_addr(h["Address"], "ST").alias("st_location"),
        _first_addr(h["Address"], "SF").alias("sf_location"),
        _size(h["Notes"]).alias("note_count"),
        (direct + packed).cast("int").alias("line_count"),
    )


def receipt_lines(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines at either depth; direct lines numbered first, then packed ones.

    Where ``docs`` has ``nested_lots`` (see ``sections.with_nested_lots``), each line gets its own as ``nested_lt_reference``.
    """
    levels = F.coalesce(F.col("doc.OrderLevel"), F.array())
    direct = F.flatten(F.transform(levels, lambda o: F.coalesce(o["LineItem"], F.array())))
    packed = F.flatten(F.transform(
        levels,
        lambda o: F.flatten(F.transform(F.coalesce(o["OrderPack"], F.array()),
                                        lambda p: F.coalesce(p["LineItem"], F.array())))))
    tagged = F.concat(
        F.transform(direct, lambda li: F.struct(F.lit(False).alias("packed"), li.alias("li"))),
        F.transform(packed, lambda li: F.struct(F.lit(True).alias("packed"), li.alias("li"))),
    )
    lots = ["nested_lots"] if "nested_lots" in docs.columns else []
    x = docs.select("doc_id", *keep, *lots, F.posexplode(tagged).alias("pos", "t"))
    li = F.col("t.li")
    return x.select(
        "doc_id", *keep,
        (F.col("pos") + 1).cast("int").alias("line_number"),
        F.col("t.packed").alias("packed"),
        li["ItemDetail"]["VendorPartNumber"].alias("vendor_part"),
        li["ItemDetail"]["ShipQty"].alias("ship_qty"),
        li["ItemDetail"]["ShipQtyUOM"].alias("uom"),
        li["ItemDetail"]["WarehouseLotID"].alias("warehouse_lot"),
        _first_ref(li["References"]).alias("lt_reference"),
        *[F.get(c, F.col("pos")).alias("nested_lt_reference") for c in lots],
    )


# ---------------------------------------------------------------- 945 shipments

def shipment_headers(docs: DataFrame) -> DataFrame:
    h = F.col("doc.Header")
    sh = h["ShipmentHeader"]
    return docs.select(
        "doc_id",
        sh["TradingPartnerId"].alias("partner"),
        sh["ShipmentIdentification"].alias("shipment_id"),
        sh["ShipDate"].alias("ship_date"),
        _first_addr(h["Address"], "SF").alias("sf_location"),
        h["QuantityTotals"]["Quantity"].alias("total_qty"),
        h["QuantityTotals"]["Weight"].alias("total_weight"),
        _size(F.col("doc.OrderLevel")).alias("order_levels"),
    )


def shipment_lines(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """OrderLevel > PackLevel > ItemLevel > ShipmentLine, positions kept.

    An order level without an OrderHeader is skipped whole.
    """
    o = (docs.select("doc_id", *keep, F.posexplode("doc.OrderLevel").alias("opos", "ol"))
         .filter(F.col("ol.OrderHeader").isNotNull()))
    p = o.select("doc_id", *keep, "opos", F.col("ol.OrderHeader").alias("oh"),
                 F.posexplode("ol.PackLevel").alias("ppos", "pl"))
    i = p.select("doc_id", *keep, "opos", "oh", "ppos", F.col("pl.Pack.ShippingSerialID").alias("serial"),
                 F.posexplode("pl.ItemLevel").alias("ipos", "il"))
    il = F.col("il")
    i = i.select("doc_id", *keep, "opos", "oh", "ppos", "serial", "ipos",
                 first_where(il["PhysicalDetails"], lambda d: d["WeightQualifier"] == "G", "PackWeight").alias("gross_weight"),
                 first_where(il["PhysicalDetails"], lambda d: d["WeightQualifier"] == "N", "PackWeight").alias("net_weight"),
                 _first_ref(il["References"]).alias("lt_reference"),
                 F.posexplode(il["ShipmentLine"]).alias("lpos", "sl"))
    sl = F.col("sl")
    return i.select(
        "doc_id", *keep,
        (F.col("opos") + 1).cast("int").alias("order_pos"),
        (F.col("ppos") + 1).cast("int").alias("pack_pos"),
        (F.col("ipos") + 1).cast("int").alias("item_pos"),
        (F.col("lpos") + 1).cast("int").alias("line_pos"),
        F.col("oh.DepositorOrderNumber").alias("order_number"),
        F.col("oh.PurchaseOrderNumber").alias("po_number"),
        "serial",
        sl["LineSequenceNumber"].alias("line_sequence"),
        sl["VendorPartNumber"].alias("vendor_part"),
        sl["OrderQty"].alias("order_qty"),
        sl["ShipQty"].alias("ship_qty"),
        sl["ShipQtyUOM"].alias("uom"),
        F.try_element_at(sl["ProductID"], F.lit(1))["PartNumber"].alias("lot_part"),
        "gross_weight", "net_weight", "lt_reference",
    )


SHIPMENT_LINE_KEYS = ["doc_id", "order_pos", "pack_pos", "item_pos", "line_pos"]


# ---------------------------------------------------------------- 947 adjustments

def adjustment_lines(docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per LineItem with header fields; ``lot_refs`` keeps the LT references.

    With ``keep_empty``, a document without lines gives one row without a line number.
    """
    lines = F.posexplode_outer if keep_empty else F.posexplode
    h = F.col("doc.Header")
    x = docs.select(
        "doc_id",
        h["HeaderOrder"]["TradingPartnerId"].alias("partner"),
        h["HeaderOrder"]["DocumentId"].alias("document_id"),
        h["HeaderOrder"]["Date"].alias("doc_date"),
        F.try_element_at(h["Address"], F.lit(1))["AddressLocationNumber"].alias("location"),
        F.col("doc.Summary").isNotNull().alias("has_summary"),
        lines("doc.LineItem").alias("pos", "li"),
    )
    lt = F.filter(F.coalesce(F.col("li.References"), F.array()), lambda r: r["ReferenceQual"] == "LT")
    return x.select(
        "doc_id",
        (F.col("pos") + 1).cast("int").alias("line_number"),
        "partner", "document_id", "doc_date", "location",
        F.col("li.ItemDetail.VendorPartNumber").alias("vendor_part"),
        F.col("li.ItemDetail.AdjReasonCode").alias("reason"),
        F.col("li.ItemDetail.QtyAdjusted").alias("qty"),
        F.col("li.ItemDetail.QtyAdjustedUOM").alias("uom"),
        F.transform(lt, lambda r: r["ReferenceID"]).alias("lots"),
        "has_summary",
        lt.alias("lot_refs"),
    )


ADJUSTMENT_COLUMNS = ["doc_id", "line_number", "partner", "document_id", "doc_date", "location", "vendor_part",
                      "reason", "qty", "uom", "lots", "has_summary"]


# ---------------------------------------------------------------- generic

def drop_documents(sections: dict[str, DataFrame], doc_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove chosen documents and every row descending from them, in every section.

    ``doc_ids`` holds one ``doc_id`` column; each section loses its rows by a
    left-anti join on ``doc_id`` (a shuffle only if the drop list is large).
    """
    drop = doc_ids.select("doc_id").distinct()
    return {name: df.join(drop, "doc_id", "left_anti") for name, df in sections.items()}
