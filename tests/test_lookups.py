"""Tiered lookups, warehouse resolution and fulfilment matching against plain-Python rules."""

from __future__ import annotations

import pytest
from conftest import keyed, raw_rows
from test_shredding import _same

import brute_force as bf
from tradehub.plans import orders, receipts, shipments


def _rows(spark, data_dir, name):
    return [r.asDict(recursive=True) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    names = ["customer_accounts", "customer_sites", "location_lookups", "inv_items", "item_xrefs",
             "warehouse_orgs", "sales_orders", "sales_lines", "delivery_details"]
    t = {n: _rows(spark, data_dir, n) for n in names}
    t["docs"] = raw_rows(spark, data_dir)
    return t


def test_resolve_customer(spark, data_dir, tables):
    want = bf.resolve_customer(tables["docs"], tables["customer_accounts"], tables["customer_sites"])
    _same(keyed(orders.resolve_customer(spark, data_dir), ["doc_id"]), want)


def test_resolve_ship_to_site(spark, data_dir, tables):
    want = bf.resolve_ship_to(tables["docs"], tables["customer_accounts"], tables["customer_sites"],
                              tables["location_lookups"])
    _same(keyed(orders.resolve_ship_to_site(spark, data_dir), ["doc_id"]), want)


def test_resolve_bill_to_site(spark, data_dir, tables):
    want = bf.resolve_bill_to(tables["docs"], tables["customer_accounts"], tables["customer_sites"])
    _same(keyed(orders.resolve_bill_to_site(spark, data_dir), ["doc_id"]), want)


def test_resolve_item(spark, data_dir, tables):
    want = bf.resolve_item(tables["docs"], tables["customer_accounts"], tables["customer_sites"],
                           tables["inv_items"], tables["item_xrefs"])
    _same(keyed(orders.resolve_item(spark, data_dir), ["doc_id", "line_number"]), want)


def test_resolve_warehouse(spark, data_dir, tables):
    want = bf.resolve_warehouse(tables["docs"], tables["warehouse_orgs"])
    _same(keyed(shipments.resolve_warehouse(spark, data_dir), ["doc_id"]), want)


def test_resolve_receipt_orgs(spark, data_dir, tables):
    want = bf.resolve_receipt_orgs(tables["docs"], tables["warehouse_orgs"], tables["delivery_details"])
    _same(keyed(receipts.resolve_receipt_orgs(spark, data_dir), ["doc_id"]), want)


def test_resolve_receipt_lot(spark, data_dir, tables):
    _same(keyed(receipts.resolve_receipt_lot(spark, data_dir), ["doc_id", "line_number"]),
          bf.resolve_receipt_lot(tables["docs"]))


def test_match_fulfillment(spark, data_dir, tables):
    want = bf.match_fulfillment(tables["docs"], tables["warehouse_orgs"], tables["inv_items"],
                                tables["sales_orders"], tables["sales_lines"], tables["delivery_details"])
    key = ["doc_id", "order_pos", "pack_pos", "item_pos", "line_pos", "match_no"]
    _same(keyed(shipments.match_fulfillment(spark, data_dir), key), want)


def test_reconcile_line_numbers(spark, data_dir, tables):
    want = bf.reconcile_line_numbers(tables["docs"], tables["sales_orders"], tables["sales_lines"])
    got = {k: v[0] for k, v in
           keyed(shipments.reconcile_line_numbers(spark, data_dir), ["doc_id", "order_number", "line_number"]).items()}
    _same(got, want)
