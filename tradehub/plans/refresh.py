"""Shipments validated again after the replicas they depend on were brought up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.operators import shred, sync
from tradehub.plans.common import parsed
from tradehub.plans.replication import files, live_replica, typed_lines, with_empty_files
from tradehub.plans.shipments import KEYS, headers_with_org, match_lines, validate
from tradehub.plans.warehouses import orgs
from tradehub.session import materialize
from tradehub.sources.keyed import KeyedTable
from tradehub.sources.tables import table
from tradehub.specs import REPLICAS

NEEDED = ("inv_items", "sales_orders", "sales_lines", "delivery_details")
OPEN_FLAGS = ("N", "R", "E")


def refreshed_replica(spark: SparkSession, data_dir: str, target: str) -> KeyedTable:
    """A replica with all extract files for it, of which those that an earlier run loaded aren't loaded again."""
    live = live_replica(spark, data_dir, target, "refresh")
    known = [int(f) for f in live.loaded_files()]
    extracts = files(spark, data_dir, "EXTRACT").filter((F.col("target") == target) & ~F.col("file_id").isin(known))
    t = typed_lines(extracts, live.spec)
    good = sync.good_files(with_empty_files(sync.reject_counts(t, ["file_id", "file_name", "target"]), extracts)).select("file_id")
    loaded = [str(r.file_id) for r in good.collect()]
    if loaded:
        rows = t.join(good, "file_id", "left_semi").filter(sync.key_filter(live.spec.keys)).withColumn("file", F.col("file_id").cast("string"))
        live.upsert(sync.latest_per_key(rows, live.spec.keys, ["file_id", "line_no"], [*live.spec.column_names, "file", "line_no"]), loaded)
    return live


def failing_lines(lines: DataFrame, headers: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(doc_id, failing): shipment lines of which any match fails validation."""
    checked = validate(match_lines(lines, headers, *[tables[name] for name in NEEDED]), headers)
    failed = checked.groupBy(*KEYS).agg(F.max(F.col("error_code").isNotNull()).alias("fails"))
    return failed.groupBy("doc_id").agg(F.count_if("fails").alias("failing"))


def affected_documents(lines: DataFrame, before: dict[str, DataFrame], live: dict[str, KeyedTable]) -> DataFrame:
    """Documents with a line whose item or order differs between the tables ``before`` and the refreshed ones.

    A changed row counts with its old and its new values, and for an order's lines and deliveries with the order they are on.
    """
    after = {name: live[name].read() for name in NEEDED}

    def changed(name: str) -> DataFrame:
        keys = list(REPLICAS[name].keys)
        moved = live[name].changes().filter("set_by.action <> 'SAME'").select(*keys).distinct()
        return before[name].join(moved, keys, "left_semi").select(after[name].columns).unionByName(after[name].join(moved, keys, "left_semi"))

    def either(name: str, *columns: str) -> DataFrame:
        return before[name].select(*columns).unionByName(after[name].select(*columns)).distinct()

    of_deliveries = changed("delivery_details").select("line_id").distinct().join(either("sales_lines", "line_id", "header_id"), "line_id").select("header_id")
    headers = changed("sales_lines").select("header_id").unionByName(of_deliveries).distinct()
    numbers = changed("sales_orders").select("source_order_number").unionByName(
        headers.join(either("sales_orders", "header_id", "source_order_number"), "header_id").select("source_order_number")).distinct()
    by_order = lines.join(numbers, lines["order_number"] == numbers["source_order_number"], "left_semi").select("doc_id")
    parts = changed("inv_items").select("item_number").distinct()
    by_item = lines.join(parts, lines["vendor_part"] == parts["item_number"], "left_semi").select("doc_id")
    return by_order.unionByName(by_item).distinct()


def revalidate_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting and failed shipments before and after all extract files were loaded: which ones fresh data clears or breaks.

    Only documents that a changed row can affect are validated a second time.
    """
    docs = parsed(spark, data_dir, "945", flags=OPEN_FLAGS, reuse=True)
    headers = materialize(headers_with_org(shred.shipment_headers(docs), orgs(spark, data_dir)))
    lines = materialize(shred.shipment_lines(docs))
    before = {name: table(spark, data_dir, name) for name in NEEDED}
    live = {name: refreshed_replica(spark, data_dir, name) for name in REPLICAS}
    affected = materialize(affected_documents(lines, before, live))
    old = failing_lines(lines, headers, before).withColumnRenamed("failing", "failing_before")
    new = failing_lines(lines.join(affected, "doc_id", "left_semi"), headers, {name: live[name].read() for name in NEEDED})
    rows = (docs.select("doc_id").join(lines.groupBy("doc_id").agg(F.count("*").alias("lines")), "doc_id", "left").join(old, "doc_id", "left")
            .join(new, "doc_id", "left").withColumn("failing_after", F.coalesce("failing", "failing_before")).drop("failing").fillna(0))
    fails = F.col("failing_before") > 0, F.col("failing_after") > 0
    outcome = F.when(fails[0] & fails[1], "FAILING").when(fails[0], "CLEARED").when(fails[1], "BROKEN").otherwise("CLEAN")
    return rows.select("doc_id", "lines", "failing_before", "failing_after", outcome.alias("outcome"))
