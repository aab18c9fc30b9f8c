"""Plain-Python versions of the document rules, written independently of the
Spark plans with ``xml.etree``: the tests run both over the same rows and
compare.  Small inputs only; nothing here is used by the library.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from decimal import Decimal, InvalidOperation

ROOTS = {"850": "Order", "944": "WarehouseTransferReceiptAdvice", "945": "Shipment",
         "947": "WarehouseInventoryAdjustmentAdvice"}

SHIP_QUALS = ("010", "10", "037", "37", "118")
ARRIVAL_QUALS = ("002", "02", "064", "64")
LATEST_QUALS = ("038", "38")
EARLIEST_QUALS = ("037", "37")


def parse(xml: str, doc_type: str):
    """(tree or None, error message or None) with the quarantine rule."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None, "XML cannot be parsed"
    if root.tag != ROOTS.get(doc_type):
        return None, "Error when parsing the XML"
    return root, None


def elements(parent, path=(), positions=()):
    """(path, positions, element) of everything below ``parent``."""
    for i, el in enumerate(parent):
        here = (*path, el.tag), (*positions, 1 + sum(e.tag == el.tag for e in parent[:i]))
        yield *here, el
        yield from elements(el, *here)


def staged_sections(root, doc_type):
    """(section, positions, element) of all sections but shipment order levels without an order."""
    for path, positions, el in elements(root):
        orders = root.findall("OrderLevel")
        if len(el) and not (doc_type == "945" and path[0] == "OrderLevel" and orders[positions[0] - 1].find("OrderHeader") is None):
            yield "/".join(path), ".".join(map(str, positions)), el


def text(el, path: str | None = None):
    """Leaf text as written; empty or missing is None."""
    if el is None:
        return None
    node = el.find(path) if path else el
    if node is None or node.text is None or node.text == "":
        return None
    return node.text


def first(els, pred):
    for e in els:
        if pred(e):
            return e
    return None


def first_addr(parent, role: str, field: str = "AddressLocationNumber"):
    a = first(parent.findall("Address"), lambda e: text(e, "AddressTypeCode") == role)
    return text(a, field)


def first_ref(parent, qual: str = "LT"):
    r = first(parent.findall("References"), lambda e: text(e, "ReferenceQual") == qual)
    return text(r, "ReferenceID")


def qty(t):
    if t is None:
        return None
    try:
        d = Decimal(t.strip())
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def parsed_docs(rows, doc_type):
    """[(doc_id, root, row)] of parseable documents of one type."""
    out = []
    for r in rows:
        if r["doc_type"] != doc_type:
            continue
        root, err = parse(r["xml"], doc_type)
        if err is None:
            out.append((r["doc_id"], root, r))
    return out


def quarantine(rows):
    out = {}
    for r in rows:
        _, err = parse(r["xml"], r["doc_type"])
        out[r["doc_id"]] = (r["doc_type"], err is None, err)
    return out


def order_headers(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "850"):
        h = root.find("Header")
        oh = h.find("OrderHeader") if h is not None else None
        hdr = h if h is not None else ET.Element("Header")
        out[doc_id] = (
            text(oh, "TradingPartnerId"), text(oh, "PurchaseOrderNumber"), text(oh, "TsetPurposeCode"),
            text(oh, "PurchaseOrderDate"), text(oh, "Vendor"), text(oh, "Department"),
            first_addr(hdr, "ST"), first_addr(hdr, "BT"), first_addr(hdr, "BS"), first_addr(hdr, "BY"),
            text(root, "Summary/TotalAmount"), text(root, "Summary/TotalLineItemNumber"),
            len(root.findall("LineItem")),
        )
    return out


def order_lines(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "850"):
        for i, li in enumerate(root.findall("LineItem"), 1):
            ol = li.find("OrderLine")
            desc = li.find("ProductOrItemDescription")
            out[(doc_id, i)] = (
                text(ol, "LineSequenceNumber"), text(ol, "BuyerPartNumber"), text(ol, "VendorPartNumber"),
                text(ol, "GTIN"), text(ol, "UPCCaseCode"), text(ol, "ConsumerPackageCode"), text(ol, "OrderQty"),
                text(ol, "OrderQtyUOM"), text(ol, "PurchasePrice"), text(desc, "ProductDescription"),
                len(li.findall("ChargesAllowances")),
            )
    return out


def pivot_dates(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "850"):
        dates = root.findall("Header/Dates")

        def pick(quals):
            d = first(dates, lambda e: text(e, "DateTimeQualifier") in quals and text(e, "Date") is not None)
            return text(d, "Date")
        out[doc_id] = (pick(SHIP_QUALS), pick(ARRIVAL_QUALS), pick(LATEST_QUALS), pick(EARLIEST_QUALS))
    return out


def concat_references(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "850"):
        parts = []
        for r in root.findall("Header/References"):
            q, i = text(r, "ReferenceQual"), text(r, "ReferenceID")
            if q is not None and i is not None:
                parts.append(f"{q}_{i}")
        out[doc_id] = " / ".join(parts) if parts else None
    return out


def concat_charges(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "850"):
        for i, li in enumerate(root.findall("LineItem"), 1):
            charges = li.findall("ChargesAllowances")
            if not charges:
                continue
            parts = []
            for c in charges:
                vals = [text(c, k) for k in ("AllowChrgAmt", "AllowChrgPercent", "AllowChrgRate")]
                vals = [v for v in vals if v is not None]
                if vals:
                    parts.append(" / ".join(vals))
            out[(doc_id, i)] = " / ".join(parts) if parts else None
    return out


def attach_by_qualifier(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "850"):
        h = root.find("Header")
        h = h if h is not None else ET.Element("Header")
        vals = []
        for role in ("ST", "BT", "SF"):
            vals += [first_addr(h, role), first_addr(h, role, "AddressName")]
        out[doc_id] = tuple(vals)
    return out


def receipt_lines(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "944"):
        direct = [(li, False) for ol in root.findall("OrderLevel") for li in ol.findall("LineItem")]
        packed = [(li, True) for ol in root.findall("OrderLevel") for op in ol.findall("OrderPack")
                  for li in op.findall("LineItem")]
        for n, (li, is_packed) in enumerate(direct + packed, 1):
            it = li.find("ItemDetail")
            out[(doc_id, n)] = (is_packed, text(it, "VendorPartNumber"), text(it, "ShipQty"), text(it, "ShipQtyUOM"),
                                text(it, "WarehouseLotID"), first_ref(li))
    return out


def receipt_headers(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "944"):
        h = root.find("Header")
        h = h if h is not None else ET.Element("Header")
        hd = h.find("HeaderDetail")
        d02 = first(h.findall("Dates"), lambda e: text(e, "DateTimeQualifier") == "02")
        n_lines = (sum(len(ol.findall("LineItem")) for ol in root.findall("OrderLevel"))
                   + sum(len(op.findall("LineItem")) for ol in root.findall("OrderLevel")
                         for op in ol.findall("OrderPack")))
        out[doc_id] = (text(hd, "TradingPartnerId"), text(hd, "ShipmentIdentification"), text(d02, "Date"),
                       first_addr(h, "ST"), first_addr(h, "SF"), len(h.findall("Notes")), n_lines)
    return out


def shipment_headers(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "945"):
        h = root.find("Header")
        h = h if h is not None else ET.Element("Header")
        sh = h.find("ShipmentHeader")
        out[doc_id] = (text(sh, "TradingPartnerId"), text(sh, "ShipmentIdentification"), text(sh, "ShipDate"),
                       first_addr(h, "SF"), text(h, "QuantityTotals/Quantity"), text(h, "QuantityTotals/Weight"),
                       len(root.findall("OrderLevel")))
    return out


def shipment_lines(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "945"):
        for o, ol in enumerate(root.findall("OrderLevel"), 1):
            oh = ol.find("OrderHeader")
            if oh is None:
                continue
            for p, pl in enumerate(ol.findall("PackLevel"), 1):
                for i, il in enumerate(pl.findall("ItemLevel"), 1):
                    phys = il.findall("PhysicalDetails")
                    g = first(phys, lambda e: text(e, "WeightQualifier") == "G")
                    n = first(phys, lambda e: text(e, "WeightQualifier") == "N")
                    for k, sl in enumerate(il.findall("ShipmentLine"), 1):
                        pid = sl.find("ProductID")
                        out[(doc_id, o, p, i, k)] = (
                            text(oh, "DepositorOrderNumber"), text(oh, "PurchaseOrderNumber"),
                            text(pl, "Pack/ShippingSerialID"), text(sl, "LineSequenceNumber"),
                            text(sl, "VendorPartNumber"), text(sl, "OrderQty"), text(sl, "ShipQty"),
                            text(sl, "ShipQtyUOM"), text(pid, "PartNumber"), text(g, "PackWeight"),
                            text(n, "PackWeight"), first_ref(il),
                        )
    return out


def adjustments(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "947"):
        ho = root.find("Header/HeaderOrder")
        addr = root.find("Header/Address")
        has_summary = root.find("Summary") is not None
        for n, li in enumerate(root.findall("LineItem"), 1):
            it = li.find("ItemDetail")
            lots = [text(r, "ReferenceID") for r in li.findall("References") if text(r, "ReferenceQual") == "LT"]
            out[(doc_id, n)] = (text(ho, "TradingPartnerId"), text(ho, "DocumentId"), text(ho, "Date"),
                                text(addr, "AddressLocationNumber"), text(it, "VendorPartNumber"),
                                text(it, "AdjReasonCode"), text(it, "QtyAdjusted"), text(it, "QtyAdjustedUOM"),
                                lots, has_summary)
    return out


def merge_notes(rows, limit: int = 4000):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "945"):
        by_code: dict[str, list[str]] = {}
        for nt in root.findall("Header/Notes"):
            code = text(nt, "NoteCode")
            if code is None:
                continue
            by_code.setdefault(code, [])
            t = text(nt, "Note")
            if t is not None:
                by_code[code].append(t)
        for code, texts in by_code.items():
            note = " ".join(texts) if texts else None
            if note is not None and len(note) > limit:
                note = note[: limit - 4] + " ..."
            out[(doc_id, code)] = note
    return out


def shipped_totals(rows):
    lines = shipment_lines(rows)
    out = {}
    for key, v in lines.items():
        doc_id, vendor_part, ship_qty, lt_ref = key[0], v[4], qty(v[6]), v[11]
        same = [w for k2, w in lines.items() if k2[0] == doc_id and w[4] == vendor_part]
        item_vals = [qty(w[6]) for w in same if qty(w[6]) is not None]
        item_total = sum(item_vals) if item_vals else None
        lot_total = None
        if lt_ref is not None:
            lot_vals = [qty(w[6]) for w in same if w[8] == lt_ref and qty(w[6]) is not None]
            lot_total = sum(lot_vals) if lot_vals else None
        out[key] = (item_total, lot_total)
        del ship_qty
    return out


# ------------------------------------------------------------ lookups


def _min(vals):
    vals = [v for v in vals if v is not None]
    return min(vals) if vals else None


def resolve_customer(rows, accounts, sites):
    heads = order_headers(rows)
    ship_flag = {s["account_id"] for s in sites if s["ship_to_flag"] in ("P", "Y")}
    bill = {s["account_id"] for s in sites if s["site_use_code"] == "BILL_TO"}
    out = {}
    for doc_id, h in heads.items():
        partner = h[0]
        accts = [a for a in accounts if partner is not None and a["partner_code"] == partner]
        ship = [a for a in accts if a["account_id"] in ship_flag]
        best = min(ship, key=lambda a: a["account_id"]) if ship else None
        acct_no = _min([a["account_number"] for a in accts if a["account_id"] in bill])
        out[doc_id] = (partner, best["party_number"] if best else None, best["party_name"] if best else None, acct_no)
    return out


def resolve_ship_to(rows, accounts, sites, lookups):
    out = {}
    site_party = {}
    for s in sites:
        site_party.setdefault(s["site_number"], []).append(s["party_site_id"])

    def via_lookup(key):
        if key is None:
            return None
        nums = [r["site_number"] for r in lookups if r["lookup_type"] == "MULTI_LOCATION" and r["match_key"] == key]
        n = _min(nums)
        return _min(site_party.get(n, [])) if n is not None else None

    for doc_id, root, _ in parsed_docs(rows, "850"):
        h = root.find("Header")
        h = h if h is not None else ET.Element("Header")
        oh = h.find("OrderHeader")
        partner, vendor = text(oh, "TradingPartnerId"), text(oh, "Vendor")
        st, bs, by = first_addr(h, "ST"), first_addr(h, "BS"), first_addr(h, "BY")
        loc = st if st is not None else (bs if bs is not None else by)
        sref = first(h.findall("References"), lambda e: text(e, "Description") == "BUYER VENDOR SUFFIX")
        sfx = text(sref, "ReferenceID")
        acct_ids = {a["account_id"] for a in accounts if partner is not None and a["partner_code"] == partner}
        ship_sites = [s for s in sites if s["account_id"] in acct_ids and s["site_use_code"] == "SHIP_TO"]

        def by_code(code):
            if code is None:
                return None
            return _min([s["party_site_id"] for s in ship_sites if s["location_code"] == code])
        tiers = [
            via_lookup(loc + sfx) if loc is not None and sfx is not None else None,
            via_lookup(loc + vendor[-3:]) if loc is not None and vendor is not None and len(vendor) >= 3 else None,
            via_lookup(loc),
            by_code(st),
            by_code(bs) if by_code(bs) is not None else by_code(by),
        ]
        hit = next(((v, i) for i, v in enumerate(tiers, 1) if v is not None), (None, None))
        out[doc_id] = hit
    return out


def resolve_bill_to(rows, accounts, sites):
    out = {}
    heads = order_headers(rows)
    for doc_id, h in heads.items():
        partner, bt = h[0], h[7]
        acct_ids = {a["account_id"] for a in accounts if partner is not None and a["partner_code"] == partner}
        cand = [s for s in sites if s["account_id"] in acct_ids and s["site_use_code"] == "BILL_TO"]
        t1 = _min([s["site_use_id"] for s in cand if bt is not None and s["location_code"] == bt])
        t2 = _min([s["site_use_id"] for s in cand if s["location_code"] is not None])
        out[doc_id] = (t1, 1) if t1 is not None else ((t2, 2) if t2 is not None else (None, None))
    return out


def resolve_item(rows, accounts, sites, items, xrefs):
    heads = order_headers(rows)
    item_numbers = {i["item_number"] for i in items}
    number_of = {}
    for i in items:
        number_of[i["item_id"]] = _min([number_of.get(i["item_id"]), i["item_number"]])
    ship_accts = {s["account_id"] for s in sites if s["site_use_code"] == "SHIP_TO"}

    def xref(sub, code, parties=None):
        if code is None or code == "":
            return None
        ids = [x["item_id"] for x in xrefs if x["sub_type"] == sub and x["cross_reference"] == code
               and (parties is None or x["party_id"] in parties)]
        return _min([number_of.get(i) for i in ids])
    out = {}
    for (doc_id, n), ln in order_lines(rows).items():
        partner = heads[doc_id][0]
        buyer, vendor, gtin, upc, pkg = ln[1], ln[2], ln[3], ln[4], ln[5]
        parties = {a["party_id"] for a in accounts
                   if partner is not None and a["partner_code"] == partner and a["account_id"] in ship_accts}
        tiers = [
            vendor if vendor not in (None, "") and vendor in item_numbers else None,
            xref("CUSTOMER_ITEM", buyer, parties),
            xref("GTIN", gtin), xref("UPC", upc), xref("UPC", pkg),
            xref("CUSTOMER_ITEM", upc), xref("CUSTOMER_ITEM", pkg), xref("CUSTOMER_ITEM", gtin),
        ]
        hit = next(((v, i) for i, v in enumerate(tiers, 1) if v is not None), None)
        if hit is None:
            hit = (vendor if vendor is not None else buyer, 0)
        out[(doc_id, n)] = hit
    return out


def _names_min(names):
    named = [n for n in (names or []) if n["language"] is not None]
    if not named:
        return None
    return min(named, key=lambda n: n["language"])["name"]


def resolve_warehouse(rows, orgs):
    out = {}
    sh = shipment_headers(rows)
    for doc_id, h in sh.items():
        partner, loc = h[0], h[3]
        ids = [o["org_id"] for o in orgs if partner is not None and loc is not None
               and o["partner_code"] == partner and o["location_code"] == loc]
        out[doc_id] = ("945", _min(ids), None)
    for doc_id, root, _ in parsed_docs(rows, "947"):
        partner = text(root, "Header/HeaderOrder/TradingPartnerId")
        loc = text(root.find("Header/Address"), "AddressLocationNumber")
        match = [o for o in orgs if partner is not None and loc is not None
                 and o["partner_code"] == partner and o["location_code"] == loc]
        oid = _min([o["org_id"] for o in match])
        name = _names_min(next(o["names"] for o in match if o["org_id"] == oid)) if oid is not None else None
        out[doc_id] = ("947", oid, name)
    return out


def resolve_receipt_orgs(rows, orgs, deliveries):
    out = {}
    loc_of = {o["org_id"]: o["location_code"] for o in orgs}
    for doc_id, h in receipt_headers(rows).items():
        partner, shipment, st, sf = h[0], h[1], h[3], h[4]
        dorgs = [d["org_id"] for d in deliveries if shipment is not None and d["delivery_name"] == shipment]

        def find(loc):
            if loc is None:
                return None
            direct = _min([o["org_id"] for o in orgs if partner is not None
                           and o["partner_code"] == partner and o["location_code"] == loc])
            if direct is not None:
                return direct
            return _min([d for d in dorgs if loc_of.get(d) == loc])
        out[doc_id] = (find(st), find(sf))
    return out


def resolve_receipt_lot(rows):
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "944"):
        direct = [li for ol in root.findall("OrderLevel") for li in ol.findall("LineItem")]
        packed = [li for ol in root.findall("OrderLevel") for op in ol.findall("OrderPack")
                  for li in op.findall("LineItem")]
        for n, li in enumerate(direct + packed, 1):
            own = first_ref(li)
            deeper = [r for child in li for r in child.iter("References") if r is not child and text(r, "ReferenceQual") == "LT"]
            nested = text(deeper[0], "ReferenceID") if deeper else None
            wh = text(li.find("ItemDetail"), "WarehouseLotID")
            if own is not None:
                out[(doc_id, n)] = (own, "REFERENCE")
            elif nested is not None:
                out[(doc_id, n)] = (nested, "NESTED")
            elif wh is not None:
                out[(doc_id, n)] = (wh, "WAREHOUSE")
            else:
                out[(doc_id, n)] = (None, None)
    return out


def match_fulfillment(rows, orgs, items, orders, lines, deliveries):
    """Every combination of item, open order, order line and delivery line, numbered with nulls last."""
    wh = resolve_warehouse(rows, orgs)
    nothing = [dict.fromkeys(("item_id", "header_id", "line_id", "delivery_detail_id", "ordered_qty", "override_flag", "flex_context"))]
    out = {}
    for key, ln in shipment_lines(rows).items():
        org, vendor, order_no = wh[key[0]][1], ln[4], ln[0]
        found = {i["item_id"] for i in items if None not in (org, vendor) and (i["item_number"], i["org_id"]) == (vendor, org)}
        combos = []
        for item_id in found or {None}:
            for o in [o for o in orders if order_no is not None and o["source_order_number"] == order_no and o["status"] == "OPEN"
                      and o["canceled_flag"] == "N" and o["cancel_request_date"] is None] or nothing:
                for sl in [sl for sl in lines if None not in (item_id, o["header_id"]) and sl["header_id"] == o["header_id"]
                           and sl["item_id"] == item_id] or nothing:
                    for d in [d for d in deliveries if sl["line_id"] is not None and d["line_id"] == sl["line_id"]
                              and d["fulfill_status"] not in (None, "CANCELED") and d["released_status"] == "R"] or nothing:
                        combos.append((item_id, o["header_id"], sl["line_id"], d["delivery_detail_id"], sl["ordered_qty"],
                                       o["override_flag"] if o["flex_context"] == "EDI" else None))
        combos.sort(key=lambda c: [(v is None, v or 0) for v in (c[1], c[2], c[3], c[0])])
        out.update({key + (m,): c for m, c in enumerate(combos, 1)})
    return out


def reconcile_line_numbers(rows, orders, lines):
    out = {}
    by_doc_order: dict = {}
    for key, ln in shipment_lines(rows).items():
        if ln[0] is None:
            continue
        seq = ln[3]
        s = by_doc_order.setdefault((key[0], ln[0]), set())
        if seq is not None and seq.strip().lstrip("+-").isdigit():
            s.add(int(seq.strip()))
    for (doc_id, order_no), shipped in by_doc_order.items():
        hs = [o["header_id"] for o in orders if o["source_order_number"] == order_no]
        hid = min(hs) if hs else None
        ordered = {sl["line_number"] for sl in lines if hid is not None and sl["header_id"] == hid}
        for n in shipped | ordered:
            status = "MATCHED" if n in shipped and n in ordered else ("ONLY_ORDERED" if n in ordered else "ONLY_SHIPPED")
            out[(doc_id, order_no, n)] = status
    return out


# ------------------------------------------------------------ versions, rows, rules, state

PENDING = ("N", "R")
MISMATCH = "PRE_VALIDATION_MISMATCH_ERROR"
PRE = "PRE_VALIDATION_ERROR"
UOM = {"CA": "CS", "LB": "LBS"}
ORDER_UOM = {"CA": "CS"}


def norm_uom(u, mapping=UOM):
    if u is None:
        return None
    v = u.strip(" ").upper()
    return mapping.get(v, v)


def keyed_orders(rows):
    out = []
    heads = order_headers(rows)
    for doc_id, root, r in parsed_docs(rows, "850"):
        partner, po = heads[doc_id][0], heads[doc_id][1]
        if partner is not None and po is not None:
            out.append((doc_id, partner, po, r))
    return out


def latest_order_headers(rows):
    groups: dict = {}
    for doc_id, partner, po, r in keyed_orders(rows):
        if r["flag"] in PENDING:
            groups.setdefault((partner, po), []).append((r["created_at"], doc_id))
    return {k: (max(v)[1], max(v)[0], len(v)) for k, v in groups.items()}


def latest_order_lines(rows):
    lines = order_lines(rows)
    best: dict = {}
    for doc_id, partner, po, r in keyed_orders(rows):
        if r["flag"] not in PENDING:
            continue
        for (d, n), ln in lines.items():
            if d != doc_id:
                continue
            cand = (r["created_at"], doc_id, ln[2], ln[6])
            k = (partner, po, n)
            if k not in best or cand[:2] > best[k][:2]:
                best[k] = cand
    return {k: (v[1], v[2], v[3]) for k, v in best.items()}


def supersede_orders(rows):
    docs = keyed_orders(rows)
    win = {}
    for doc_id, partner, po, r in docs:
        c = (r["created_at"], doc_id)
        win[(partner, po)] = max(win.get((partner, po), c), c)
    out = {}
    for doc_id, partner, po, r in docs:
        new = "D" if win[(partner, po)][1] != doc_id and r["flag"] in ("N", "P") else r["flag"]
        out[doc_id] = (partner, po, r["flag"], new)
    return out


def close_batch(rows):
    out = {}
    for r in rows:
        if r["flag"] in PENDING:
            _, err = parse(r["xml"], r["doc_type"])
            out[r["doc_id"]] = (r["flag"], "Y" if err is None else "E", err)
    return out


def normalize_units(rows):
    out = {}
    for (d, n), v in order_lines(rows).items():
        out[(d, str(n))] = ("850", v[7], norm_uom(v[7], ORDER_UOM))
    for (d, n), v in receipt_lines(rows).items():
        out[(d, str(n))] = ("944", v[3], norm_uom(v[3]))
    for k, v in shipment_lines(rows).items():
        out[(k[0], ".".join(str(x) for x in k[1:]))] = ("945", v[7], norm_uom(v[7]))
    for (d, n), v in adjustments(rows).items():
        out[(d, str(n))] = ("947", v[7], norm_uom(v[7]))
    return out


def order_header_rows(rows):
    out = {}
    for d, h in order_headers(rows).items():
        tid = "".join(x for x in (h[0], h[1]) if x is not None) or None
        out[d] = (h[0], h[1], tid, h[3], h[3], h[6], "EDI", "USD", "EDI_ORDER", True, False, False, False)
    return out


def order_line_rows(rows, stamp="0000"):
    heads = order_headers(rows)
    out = {}
    for (d, n), ln in order_lines(rows).items():
        po = heads[d][1]
        lid = "".join(x for x in (po, stamp, str(n)) if x is not None)
        out[(d, n)] = (lid, lid, "1", "ORDER", ln[1], ln[5], ln[3], ln[4], ln[8], qty(ln[6]), norm_uom(ln[7], ORDER_UOM))
    return out


def receipt_rows(rows, as_of_date="2024-07-01"):
    heads = receipt_headers(rows)
    out = {}
    for (d, n), ln in receipt_lines(rows).items():
        h = heads[d]
        date_ = (h[2] if h[2] is not None else as_of_date) + "T08:00:00+00:00"
        out[(d, n)] = (date_, h[1], h[3], h[4], qty(ln[2]), norm_uom(ln[3]), "RECEIVE", "DELIVER", "TRANSFER ORDER",
                       "AVAILABLE", "RCV", "STD")
    return out


def shipment_header_rows(rows, stamp="20240701000000"):
    from datetime import datetime, timezone
    from zoneinfo import ZoneInfo
    out = {}
    for d, h in shipment_headers(rows).items():
        shipment = None if h[1] is None else f"{h[1]}_{stamp}"
        w = qty(h[5])
        central = None
        if h[2] is not None and re_date(h[2]):
            try:
                t = datetime.fromisoformat(h[2]).replace(tzinfo=timezone.utc).astimezone(ZoneInfo("America/Chicago"))
                off = t.utcoffset().total_seconds()
                sign = "-" if off < 0 else "+"
                off = abs(int(off))
                central = t.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{off // 3600:02d}:{off % 3600 // 60:02d}"
            except ValueError:
                central = None
        out[d] = (shipment, shipment, shipment, w if w is not None else Decimal("0.000000"), "LBS", central,
                  "CreateAndConfirmShipment")
    return out


def re_date(t):
    import re
    return re.fullmatch(r"\d{4}-\d{2}-\d{2}", t) is not None


def adjustment_rows(rows):
    out = {}
    for (d, n), v in adjustments(rows).items():
        q = qty(v[6])
        kind = None if q is None or q == 0 else ("Account Alias Receipt" if q > 0 else "Account Alias Issue")
        out[(d, n)] = (q, kind, None if v[2] is None else v[2] + "T08:00:00-05:00", norm_uom(v[7]), "EDI", 1,
                       "AVAILABLE")
    return out


def adjustment_lot_refs(rows):
    """{(doc_id, line): [(ReferenceID, Date)]} of LT references."""
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "947"):
        for n, li in enumerate(root.findall("LineItem"), 1):
            out[(doc_id, n)] = [(text(r, "ReferenceID"), text(r, "Date")) for r in li.findall("References")
                                if text(r, "ReferenceQual") == "LT"]
    return out


def adjustment_lots(rows):
    lines = adjustments(rows)
    out = {}
    for (d, n), refs in adjustment_lot_refs(rows).items():
        for p, (num, dt) in enumerate(refs, 1):
            out[(d, n, p)] = (num, dt, qty(lines[(d, n)][6]), lines[(d, n)][2])
    return out


def adjustment_totals(rows):
    lines = adjustments(rows)
    refs = adjustment_lot_refs(rows)
    with_lot = {k: qty(v[6]) for k, v in lines.items() if refs[k]}
    out = {}
    for (d, n), q in with_lot.items():
        vals = [v for (d2, _), v in with_lot.items() if d2 == d and v is not None]
        out[(d, n)] = (q, sum(vals) if vals else None)
    return out


def validate_orders(rows):
    dates = pivot_dates(rows)
    out = {}
    for d, h in order_header_rows(rows).items():
        no_dates = all(x is None for x in dates[d])
        no_tid = h[2] is None
        out[d] = (PRE if no_dates or no_tid else None, no_dates, no_tid)
    return out


def validate_receipts(rows):
    heads = receipt_headers(rows)
    lots = resolve_receipt_lot(rows)
    out = {}
    for (d, n), ln in receipt_lines(rows).items():
        hf = heads[d][1] is None or heads[d][2] is None
        lf = [name for name, v in (("ITEM", ln[1]), ("QUANTITY", ln[2]), ("UOM", ln[3]), ("LOT", lots[(d, n)][0]))
              if v is None]
        out[(d, n)] = (hf, lf, PRE if hf or lf else None)
    return out


def validate_adjustments(rows, orgs):
    wh = resolve_warehouse(rows, orgs)
    refs = adjustment_lot_refs(rows)
    out = {}
    for (d, n), v in adjustments(rows).items():
        fails = [name for name, x in (("DOCUMENT_ID", v[1]), ("DATE", v[2]), ("PARTNER", v[0]), ("WAREHOUSE", wh[d][2]))
                 if x is None]
        lot_fails = sum(1 for num, dt in refs[(d, n)] if num is None or dt is None)
        out[(d, n)] = (fails, lot_fails, PRE if fails or lot_fails else None)
    return out


def validate_shipments(rows, orgs, items, orders, lines, deliveries):
    wh = resolve_warehouse(rows, orgs)
    heads = shipment_headers(rows)
    sl = shipment_lines(rows)
    out = {}
    for k, m in match_fulfillment(rows, orgs, items, orders, lines, deliveries).items():
        d = k[0]
        h, ln, org = heads[d], sl[k[:5]], wh[d][1]
        fails = [n for n, x in (("SHIPMENT_ID", h[1]), ("SHIP_DATE", h[2]), ("PARTNER", h[0]), ("WAREHOUSE", org))
                 if x is None]
        field = [n for n, x in (("PART", ln[4]), ("QUANTITY", ln[6]), ("UOM", ln[7]), ("LOT", ln[11])) if x is None]
        fails += field
        if not field:
            fails += [n for n, x in (("R_WAREHOUSE", org), ("ORDER", m[1]), ("DELIVERY_LINE", m[3]), ("ITEM", m[0]))
                      if x is None]
        out[k] = (fails, PRE if fails else None)
    return out


def classify_shipped_quantity(rows, orgs, items, orders, lines, deliveries):
    sl = shipment_lines(rows)
    number_of = {x["line_id"]: x["line_number"] for x in lines}
    out = {}
    for k, m in match_fulfillment(rows, orgs, items, orders, lines, deliveries).items():
        ln = sl[k[:5]]
        ship, ordered = qty(ln[6]), m[4] if m[4] is not None else Decimal(0)
        qm = "Y" if ship is not None and ship == ordered else ("SHORT_SHIP" if ship is not None and ship < ordered
                                                               else "OVER_SHIP")
        num = number_of.get(m[2]) if m[2] is not None else None
        seq = ln[3]
        if seq is not None and num is not None and seq == str(num):
            lm = "Y"
        else:
            lm = f"LINE MISMATCH: XML = {seq if seq is not None else 'null'} /  DLA = {num if num is not None else 'null'}"
        out[k] = (qm, lm)
    return out


def quantity_mismatch_hold(rows, orgs, items, orders, lines, deliveries):
    v = validate_shipments(rows, orgs, items, orders, lines, deliveries)
    totals = shipped_totals(rows)
    out = {}
    for k, m in match_fulfillment(rows, orgs, items, orders, lines, deliveries).items():
        if v[k][1] is not None:
            continue
        total, ordered, override = totals[k[:5]][0], m[4], m[5]
        held = total is not None and ordered is not None and total != ordered and override in (None, "N")
        out[k] = (total, ordered, held, MISMATCH if held else None)
    return out


def shipment_line_rows(rows, orgs, items, orders, lines, deliveries):
    sl = shipment_lines(rows)
    out = {}
    for k, m in match_fulfillment(rows, orgs, items, orders, lines, deliveries).items():
        if m[3] is None:
            continue
        ln = sl[k[:5]]
        out[k[:5] + (m[3],)] = (ln[4], qty(ln[6]), norm_uom(ln[7]), ln[11], qty(ln[9]), qty(ln[10]), m[4],
                                "AVAILABLE")
    return out


def reconciliation_summary(rows, orders, lines):
    by: dict = {}
    for (d, o, n), status in reconcile_line_numbers(rows, orders, lines).items():
        by.setdefault((d, o), []).append((n, status))
    out = {}
    for k, v in by.items():
        bad = sorted(x for x in v if x[1] != "MATCHED")
        parts = [f"( F: {n if s == 'ONLY_ORDERED' else 'NULL'} -> X: {n if s == 'ONLY_SHIPPED' else 'NULL'})"
                 for n, s in bad]
        out[k] = (len(bad), " ; ".join(parts) if parts else None)
    return out


def business_keys(rows):
    keys = set()
    for d, h in order_headers(rows).items():
        if h[0] is not None and h[1] is not None:
            keys.add(("850", f"{h[0]}|{h[1]}"))
    for d, h in receipt_headers(rows).items():
        if h[1] is not None:
            keys.add(("944", h[1]))
    for d, h in shipment_headers(rows).items():
        if h[1] is not None:
            keys.add(("945", h[1]))
    for (d, _), v in adjustments(rows).items():
        if v[1] is not None:
            keys.add(("947", v[1]))
    for doc_id, root, _ in parsed_docs(rows, "947"):
        did = text(root, "Header/HeaderOrder/DocumentId")
        if did is not None:
            keys.add(("947", did))
    return keys


def apply_acknowledgements(rows, acks):
    known = business_keys(rows)
    distinct = {a["ack_id"]: a for a in acks}
    status = {}
    for i, a in distinct.items():
        if (a["doc_type"], a["doc_key"]) not in known:
            status[i] = "UNKNOWN_KEY"
        elif a["flag"] == "E" and a["error_code"] is None:
            status[i] = "MISSING_CODE"
        elif a["flag"] not in ("Y", "N", "E"):
            status[i] = "BAD_FLAG"
        else:
            status[i] = "APPLIED"
    latest = {}
    for i, a in distinct.items():
        if status[i] == "APPLIED" and a["level"] == "HEADER":
            k = (a["doc_type"], a["doc_key"])
            if k not in latest or (a["created_at"], i) > (latest[k]["created_at"], latest[k]["ack_id"]):
                latest[k] = a
    out = {}
    for i, a in distinct.items():
        ff = fc = None
        if status[i] == "APPLIED" and a["level"] == "HEADER":
            w = latest[(a["doc_type"], a["doc_key"])]
            ff = w["flag"]
            fc = w["error_code"] if w["flag"] == "E" else None
        out[i] = (a["doc_type"], a["doc_key"], status[i], ff, fc)
    return out


def set_document_state(rows, acks):
    latest = {}
    for a in {a["ack_id"]: a for a in acks}.values():
        if a["level"] == "STAGED" and a["doc_type"] == "945":
            k = a["doc_key"]
            if k not in latest or (a["created_at"], a["ack_id"]) > (latest[k]["created_at"], latest[k]["ack_id"]):
                latest[k] = a
    out = {}
    for doc_id, root, _ in parsed_docs(rows, "945"):
        sid = text(root, "Header/ShipmentHeader/ShipmentIdentification")
        if sid not in latest:
            continue
        a = latest[sid]
        levels = [ol for ol in root.findall("OrderLevel") if ol.find("OrderHeader") is not None]
        packs = [p for ol in levels for p in ol.findall("PackLevel")]
        items_ = [i for p in packs for i in p.findall("ItemLevel")]
        n_lines = sum(len(i.findall("ShipmentLine")) for i in items_)
        for section, n in (("header", 1), ("order", len(levels)), ("pack", len(packs)), ("item", len(items_)),
                           ("line", n_lines)):
            if n > 0:
                out[(doc_id, section)] = (a["flag"], a["error_code"] if section == "header" else None)
    return out
