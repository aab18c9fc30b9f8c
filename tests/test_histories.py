"""Line states, order revisions, the stock ledger and fill status against plain-Python rules."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

from tests import brute_force as bf
from tests.conftest import keyed, raw_rows
from tradehub.plans import inventory, orders
from tradehub.sources.store import VersionedTable, namespace_for


def rows_of(spark, data_dir, name):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]


def landing(rows):
    return {r["doc_id"]: (r["created_at"], r["doc_id"]) for r in rows}


def newest(headers, landed, key):
    """Documents that are the last of their key, or have none."""
    last = {}
    for d, h in headers.items():
        last[key(h)] = max(last.get(key(h), landed[d]), landed[d])
    return {d for d, h in headers.items() if key(h) is None or last[key(h)] == landed[d]}


def same_number(a, b):
    return a == b or (bf.qty(a) is not None and bf.qty(a) == bf.qty(b))


def test_order_revisions(spark, data_dir):
    rows = raw_rows(spark, data_dir)
    landed, lines, versions = landing(rows), defaultdict(dict), defaultdict(list)
    for (doc, n), v in bf.order_lines(rows).items():
        lines[doc][n] = (v[2], v[6], v[7], v[8])
    for doc, partner, po, _ in bf.keyed_orders(rows):
        versions[partner, po].append(landed[doc])
    expected = {}
    for key, docs in versions.items():
        ids = [d for _, d in sorted(set(docs))]
        for version, (a, b) in enumerate(zip(ids, ids[1:]), 2):
            for n in lines[a].keys() | lines[b].keys():
                old, new = lines[a].get(n), lines[b].get(n)
                unit = {"CA": "CS"}
                if old and new and old[0] == new[0] and same_number(old[1], new[1]) and same_number(old[3], new[3]) \
                        and bf.norm_uom(old[2], unit) == bf.norm_uom(new[2], unit):
                    continue
                change = "CHANGED" if old and new else "ADDED" if new else "REMOVED"
                pairs = zip(old or (None,) * 4, new or (None,) * 4)
                expected[*key, version, n] = (change, *(x for pair in pairs for x in pair))
    assert expected and keyed(orders.order_revisions(spark, data_dir), ["partner", "po_number", "version", "line_number"]) == expected


def day(text, landed):
    try:
        return date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text) else landed.date()
    except ValueError:
        return landed.date()


def test_inventory_ledger(spark, data_dir):
    rows = raw_rows(spark, data_dir)
    warehouses, landed = rows_of(spark, data_dir, "warehouse_orgs"), landing(rows)
    placed = bf.resolve_warehouse(rows, warehouses)
    received = bf.resolve_receipt_orgs(rows, warehouses, rows_of(spark, data_dir, "delivery_details"))
    booked, unbooked = defaultdict(lambda: [Decimal(0)] * 3), 0

    def book(column, org, item, unit, when, quantity):
        nonlocal unbooked
        if org is None or item is None or bf.qty(quantity) is None:
            unbooked += 1
            return
        sums = booked[org, item, bf.norm_uom(unit), when]
        booked[org, item, bf.norm_uom(unit), when] = [s + bf.qty(quantity) * (i == column) for i, s in enumerate(sums)]

    heads = bf.receipt_headers(rows)
    stay = newest(heads, landed, lambda h: h[1])
    for (doc, _), v in bf.receipt_lines(rows).items():
        if doc in stay:
            book(0, received[doc][0], v[1], v[3], day(heads[doc][2], landed[doc][0]), v[2])
    heads = bf.shipment_headers(rows)
    stay = newest(heads, landed, lambda h: h[1])
    for (doc, *_), v in bf.shipment_lines(rows).items():
        if doc in stay:
            book(1, placed[doc][1], v[4], v[7], day(heads[doc][2], landed[doc][0]), v[6])
    heads = {d: bf.text(root, "Header/HeaderOrder/DocumentId") for d, root, _ in bf.parsed_docs(rows, "947")}
    stay = newest(heads, landed, lambda h: h)
    for (doc, _), v in bf.adjustments(rows).items():
        if doc in stay:
            book(2, placed[doc][1], v[4], v[7], day(v[2], landed[doc][0]), v[6])
    expected, balance = {}, defaultdict(Decimal)
    for key in sorted(booked, key=lambda k: k[3]):
        a, b, c = booked[key]
        balance[key[:3]] += a - b + c
        expected[key] = (a, b, c, balance[key[:3]])
    assert expected and keyed(inventory.inventory_ledger(spark, data_dir), ["org_id", "item", "uom", "day"]) == expected
    apart = VersionedTable(spark, "unbooked_lines", namespace_for(data_dir)).read()
    assert apart.count() == unbooked and apart.filter("reason is null").count() == 0


def test_lot_trace(spark, data_dir):
    rows = raw_rows(spark, data_dir)
    landed, traced, without_lot = landing(rows), {}, 0
    buyers = defaultdict(set)
    for order in rows_of(spark, data_dir, "sales_orders"):
        buyers[order["source_order_number"]] |= {order["partner_code"]} - {None}

    def trace(column, lot, item, unit, quantity, order=None):
        if lot is None or item is None:
            return
        sums, orders_of = traced.setdefault((lot, item, bf.norm_uom(unit)), ([Decimal(0)] * 3, set()))
        sums[column] += bf.qty(quantity) or 0
        orders_of |= {order} - {None}

    stay, lots = newest(bf.receipt_headers(rows), landed, lambda h: h[1]), bf.resolve_receipt_lot(rows)
    for (doc, n), v in bf.receipt_lines(rows).items():
        if doc in stay:
            trace(0, lots[doc, n][0], v[1], v[3], v[2])
    stay = newest(bf.shipment_headers(rows), landed, lambda h: h[1])
    for (doc, *_), v in bf.shipment_lines(rows).items():
        if doc in stay:
            without_lot += v[11] is None
            trace(1, v[11], v[4], v[7], v[6], v[0])
    stay = newest({d: bf.text(root, "Header/HeaderOrder/DocumentId") for d, root, _ in bf.parsed_docs(rows, "947")}, landed, lambda h: h)
    for (doc, _), v in bf.adjustments(rows).items():
        for lot in set(v[8]) if doc in stay else ():
            trace(2, lot, v[4], v[7], v[6])
    expected = {key: (*sums, sorted(found), sorted(set().union(*(buyers[o] for o in found)))) for key, (sums, found) in traced.items()}
    assert expected and keyed(inventory.lot_trace(spark, data_dir), ["lot", "item", "uom"]) == expected
    assert VersionedTable(spark, "shipped_without_lot", namespace_for(data_dir)).read().count() == without_lot



def test_order_fill_status(spark, data_dir):
    rows = raw_rows(spark, data_dir)
    live = {o["header_id"]: o["source_order_number"] for o in rows_of(spark, data_dir, "sales_orders") if o["canceled_flag"] != "Y"}
    ordered = defaultdict(Decimal)
    for s in rows_of(spark, data_dir, "sales_lines"):
        if s["line_status"] != "CANCELED" and s["header_id"] in live:
            ordered[s["header_id"], s["item_id"]] += s["ordered_qty"] or 0
    order_of, item_of = {}, {}
    for h in {h for h, _ in ordered}:
        order_of[live[h]] = min(h, order_of.get(live[h], h))
    for i in rows_of(spark, data_dir, "inv_items"):
        item_of[i["item_number"]] = min(i["item_id"], item_of.get(i["item_number"], i["item_id"]))
    stay = newest(bf.shipment_headers(rows), landing(rows), lambda h: h[1])
    shipped, documents = defaultdict(Decimal), defaultdict(set)
    for (doc, *_), v in bf.shipment_lines(rows).items():
        key = (order_of.get(v[0]) if v[0] is not None else None, item_of.get(v[4]) if v[4] is not None else None)
        if doc in stay and key in ordered and None not in key:
            shipped[key] += bf.qty(v[6]) or 0
            documents[key].add(doc)
    expected = {}
    for key, o in ordered.items():
        s, n = shipped[key], len(documents[key])
        status = "NOT_SHIPPED" if not n else "Y" if s == o else "SHORT_SHIP" if s < o else "OVER_SHIP"
        expected[key] = (o, s, n, max(o - s, 0), status)
    assert documents and keyed(inventory.order_fill_status(spark, data_dir), ["header_id", "item_id"]) == expected
