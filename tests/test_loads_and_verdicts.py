"""Loads that build on each other, odd CSV lines, document verdicts, retries and documents without lines."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from tradehub.operators import rollup, shred
from tradehub.plans import adjustments, orders, receipts, shipments
from tradehub.streaming import documents as document_stream


# Made-up documents: what may and may not stand around the root element.
VERDICTS = [("<Order><a/></Order>", True), ("<Order/>", True), ('<Order a="/>"/>', True), ("<Order></Order>junk", False),
            ("<Order></Order><Order></Order>", False), ("<Order></Order></Order>", False), ("<Order></Order><!-- open", False),
            ("<Order></Order >\n<!-- </Order> --> <?end x?>\n", True), ("<!DOCTYPE Order>\n<Order></Order>", True),
            ('<?xml version="1.0"?><!-- a --><?style x?><Order><![CDATA[</Order>]]></Order>', True), ("<Order/>junk", False),
            ("<Order><Note><Order>7</Order></Note></Order>", True), ('<Order><Order a=">"><Order/></Order><Order></Order></Order> ', True),
            ("<Order><Order></Order></Order><Order></Order>", False), ("<Order><Order></Order></Order>x", False),
            ("<Order><Orders></Orders></Order>", True)]


def test_document_verdicts(spark):
    raw = spark.createDataFrame([(i, "850", x) for i, (x, _) in enumerate(VERDICTS)], "doc_id long, doc_type string, xml string")
    checked = shred.check_documents(raw)
    found = {r.doc_id: r.ok for r in checked.filter("ok or not ok").collect()}
    assert [found[i] for i in range(len(VERDICTS))] == [ok for _, ok in VERDICTS]
    plan = checked.filter("ok")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") == 1


def test_stream_reads_tables_stored_as_folders(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/edi_documents.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "edi_documents.parquet"))
    assert document_stream.stream_documents(spark, str(tmp_path)).count() == table.count()


def test_deep_forests_and_changes_from_null(spark):
    chain = [(f"r{i:03}", f"r{i + 1:03}" if i < 66 else None, "NEW") for i in range(67)]
    runs = spark.createDataFrame([*chain, ("p", None, "NEW"), ("leaf", "p", "NEW")], "run_id string, parent_id string, status string")
    updates = spark.createDataFrame([("r000", 1, "DONE"), ("leaf", 2, None), ("leaf", 3, "B")], "run_id string, seq long, status string")
    found = {r.run_id: r.status for r in rollup.propagate_status(runs.coalesce(1), updates).collect()}
    assert {found[r] for r, _, _ in chain} == {"DONE"} and (found["leaf"], found["p"]) == ("B", "NEW")


def test_processed_orders_are_never_superseded_ones(spark, medium_dir):
    old = {r.doc_id for r in orders.supersede_orders(spark, medium_dir).filter("new_flag = 'D'").collect()}
    found = {r.doc_id for r in orders.process_purchase_orders(spark, medium_dir).select("doc_id").distinct().collect()}
    assert found and not found & old


@pytest.mark.parametrize(("doc_type", "job", "root"), [
    ("944", receipts.process_transfer_receipts, "WarehouseTransferReceiptAdvice"), ("945", shipments.process_shipping_advices, "Shipment"),
    ("947", adjustments.process_inventory_adjustments, "WarehouseInventoryAdjustmentAdvice")])
def test_documents_without_lines_stay(spark, small_dir, tmp_path, doc_type, job, root):
    for name in ("warehouse_orgs", "delivery_details", "sales_orders", "sales_lines", "inv_items", "item_xrefs"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    docs = spark.read.parquet(f"{small_dir}/edi_documents.parquet").filter(F.col("doc_type") == doc_type)
    empty = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "flag": F.lit("N"), "xml": F.lit(f"<{root}><Header/></{root}>")})
    docs.unionByName(empty).write.parquet(str(tmp_path / "edi_documents.parquet"))
    assert job(spark, str(tmp_path)).filter("doc_id = -1").count() == 1
