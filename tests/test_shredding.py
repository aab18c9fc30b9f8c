"""Shredding, quarantine and per-document aggregates against plain-Python rules."""

from __future__ import annotations

import pytest
from conftest import keyed, raw_rows

import brute_force as bf
from tradehub.plans import adjustments, documents, orders, receipts, shipments


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return raw_rows(spark, data_dir)


def _same(got: dict, want: dict):
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert not missing, f"missing keys {sorted(missing, key=str)[:5]}"
    assert not extra, f"unexpected keys {sorted(extra, key=str)[:5]}"
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diff, f"{len(diff)} rows differ, e.g. {diff[:3]}"


def test_quarantine(spark, data_dir, rows):
    got = keyed(documents.quarantine_malformed(spark, data_dir), ["doc_id"])
    _same(got, bf.quarantine(rows))


def test_order_headers(spark, data_dir, rows):
    _same(keyed(orders.shred_order_headers(spark, data_dir), ["doc_id"]), bf.order_headers(rows))


def test_order_lines(spark, data_dir, rows):
    _same(keyed(orders.shred_order_lines(spark, data_dir), ["doc_id", "line_number"]), bf.order_lines(rows))


def test_pivot_dates(spark, data_dir, rows):
    _same(keyed(orders.pivot_order_dates(spark, data_dir), ["doc_id"]), bf.pivot_dates(rows))


def test_concat_references(spark, data_dir, rows):
    got = {k: v[0] for k, v in keyed(orders.concat_references(spark, data_dir), ["doc_id"]).items()}
    _same(got, bf.concat_references(rows))


def test_concat_charges(spark, data_dir, rows):
    got = {k: v[0] for k, v in keyed(orders.concat_charges(spark, data_dir), ["doc_id", "line_number"]).items()}
    _same(got, bf.concat_charges(rows))


def test_attach_by_qualifier(spark, data_dir, rows):
    _same(keyed(orders.attach_by_qualifier(spark, data_dir), ["doc_id"]), bf.attach_by_qualifier(rows))


def test_receipt_headers(spark, data_dir, rows):
    _same(keyed(receipts.shred_receipt_headers(spark, data_dir), ["doc_id"]), bf.receipt_headers(rows))


def test_receipt_lines(spark, data_dir, rows):
    _same(keyed(receipts.shred_receipt_lines(spark, data_dir), ["doc_id", "line_number"]), bf.receipt_lines(rows))


def test_shipment_headers(spark, data_dir, rows):
    _same(keyed(shipments.shred_shipment_headers(spark, data_dir), ["doc_id"]), bf.shipment_headers(rows))


def test_shipment_lines(spark, data_dir, rows):
    key = ["doc_id", "order_pos", "pack_pos", "item_pos", "line_pos"]
    _same(keyed(shipments.shred_shipment_lines(spark, data_dir), key), bf.shipment_lines(rows))


def test_adjustments(spark, data_dir, rows):
    got = {k: tuple(list(v) if isinstance(v, list) else v for v in t)
           for k, t in keyed(adjustments.shred_adjustments(spark, data_dir), ["doc_id", "line_number"]).items()}
    _same(got, bf.adjustments(rows))


def test_merge_notes(spark, data_dir, rows):
    got = {k: v[0] for k, v in keyed(shipments.merge_notes(spark, data_dir), ["doc_id", "note_code"]).items()}
    _same(got, bf.merge_notes(rows))


def test_shipped_totals(spark, data_dir, rows):
    key = ["doc_id", "order_pos", "pack_pos", "item_pos", "line_pos"]
    _same(keyed(shipments.shipped_totals(spark, data_dir), key), bf.shipped_totals(rows))
