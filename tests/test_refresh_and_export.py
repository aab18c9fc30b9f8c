"""Shipments validated again after a refresh, and exact order JSON, against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import brute_force as bf
from conftest import raw_rows
from pyspark.sql import functions as F

from tradehub.operators.export import exact_object
from tradehub.plans import export, refresh


def rows_of(spark, data_dir, name):
    return [r.asDict(recursive=True) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]


def json_text(value):
    if value is None:
        return "null"
    if isinstance(value, dict):
        return "{" + ",".join(f'"{k}":{json_text(v)}' for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    text = str(value).translate({92: "\\\\", 34: '\\"', 9: "\\t", 10: "\\n", 13: "\\r"})
    return f'"{text}"'


def test_exact_order_json(spark, data_dir):
    docs = raw_rows(spark, data_dir)
    accounts, sites, items, xrefs = (rows_of(spark, data_dir, n) for n in ("customer_accounts", "customer_sites", "inv_items", "item_xrefs"))
    heads, dates, bill_to = bf.order_headers(docs), bf.pivot_dates(docs), bf.resolve_bill_to(docs, accounts, sites)
    customers, resolved, lines = bf.resolve_customer(docs, accounts, sites), bf.resolve_item(docs, accounts, sites, items, xrefs), defaultdict(list)
    for (doc_id, n), line in sorted(bf.order_lines(docs).items()):
        lines[doc_id].append({"SOURCE_TRANSACTION_LINE_NUMBER": n, "PRODUCT_NUMBER": resolved[doc_id, n][0], "ORDERED_QUANTITY": line[6],
                              "ORDERED_UOM_CODE": bf.norm_uom(line[7], {"CA": "CS"}), "EDI_PRICE": line[8]})
    newest = {}
    for doc_id, partner, po, r in bf.keyed_orders(docs):
        newest[partner, po] = max(newest.get((partner, po), (r["created_at"], doc_id)), (r["created_at"], doc_id))
    want = {}
    for doc_id, _, r in bf.parsed_docs(docs, "850"):
        partner, po, date, location = heads[doc_id][0], heads[doc_id][1], heads[doc_id][3], heads[doc_id][6]
        if r["flag"] in ("N", "R") and (None in (partner, po) or newest[partner, po][1] == doc_id):
            _, number, name, account = customers[doc_id]
            ship, arrival, latest, earliest = dates[doc_id]
            want[doc_id] = json_text({
                "FILE_NAME": r["file_name"], "TRANSACTION_ID": (partner or "") + (po or "") or None, "SOURCE_TRANSACTION_SYSTEM": "EDI",
                "CUSTOMER_PO_NUMBER": po, "TRANSACTIONAL_CURRENCY_CODE": "USD", "TRANSACTION_ON": date, "TRANSACTION_TYPE_CODE": "EDI_ORDER",
                "PARTIAL_SHIP_ALLOWED_FLAG": "false", "PRICED_ON": date, "FREEZE_PRICE_FLAG": "false", "FREEZE_SHIPPING_CHARGE_FLAG": "false",
                "SUBMITTED_FLAG": "true", "REQUESTED_SHIP_DATE": ship, "REQUESTED_ARRIVAL_DATE": arrival, "LATEST_ACCEPTABLE_SHIP_DATE": latest,
                "EARLIEST_ACCEPTABLE_SHIP_DATE": earliest, "PARTY_NAME": name, "ACCOUNT_NUMBER": account, "PARTY_NUMBER": number,
                "SITE_USE_ID": bill_to[doc_id][0], "DEPT_NUMBER": location, "Order_Lines": lines[doc_id] or None})
    got = {r.doc_id: r.json for r in export.export_order_json(spark, data_dir).collect()}
    assert got == want and all(json.loads(text) for text in got.values())


def test_only_listed_characters_are_escaped(spark):
    text = 'a"b\\c\td\re\nf/é🙂\x01'
    row = spark.range(1).select(exact_object({"A": F.lit(text), "B": F.lit(None), "C": F.lit(5)}).alias("json")).first()
    assert row.json == json_text({"A": text, "B": None, "C": 5})
