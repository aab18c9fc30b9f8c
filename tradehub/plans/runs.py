"""Run forest built from the region -> nation -> customer hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.operators.rollup import propagate_status
from tradehub.session import apply_conf, storage_root
from tradehub.sources.tables import table


def run_forest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Runs 'R'+region, 'N'+nation (parent its region), 'C'+customer (parent its nation), all NEW.

    Updates, in customer-key order: each customer run takes its trimmed market segment.
    """
    r = table(spark, data_dir, "region").select(F.concat(F.lit("R"), F.col("r_regionkey").cast("string")).alias("run_id"),
                                                 F.lit(None).cast("string").alias("parent_id"))
    n = table(spark, data_dir, "nation").select(F.concat(F.lit("N"), F.col("n_nationkey").cast("string")).alias("run_id"),
                                                 F.concat(F.lit("R"), F.col("n_regionkey").cast("string")).alias("parent_id"))
    c = table(spark, data_dir, "customer")
    cr = c.select(F.concat(F.lit("C"), F.col("c_custkey").cast("string")).alias("run_id"),
                  F.concat(F.lit("N"), F.col("c_nationkey").cast("string")).alias("parent_id"))
    runs = r.unionByName(n).unionByName(cr).withColumn("status", F.lit("NEW"))
    updates = c.select(F.concat(F.lit("C"), F.col("c_custkey").cast("string")).alias("run_id"),
                       F.col("c_custkey").cast("long").alias("seq"), F.trim("c_mktsegment").alias("status"))
    return runs, updates


def propagate_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every run after leaf updates climb the region, nation and customer forest."""
    apply_conf(spark)
    storage_root(spark)
    runs, updates = run_forest(spark, data_dir)
    return propagate_status(runs, updates)


# The same roll-up stated in SQL for this forest, for the tests.  A nation
# changes at each changed customer whose segment differs from the nation's
# value before it; a region at each nation change that differs from the
# region's value before it.  Each ends with its last change, else NEW.
RUN_STATUS_SQL = """
WITH c AS (
    SELECT c_custkey AS k, c_nationkey AS nk, trim(c_mktsegment) AS s FROM customer
), nation_events AS (
    SELECT k, nk, s, lag(s, 1, 'NEW') OVER (PARTITION BY nk ORDER BY k) AS before
    FROM c WHERE s IS NOT NULL AND s <> 'NEW' AND nk IN (SELECT n_nationkey FROM nation)
), nation_changes AS (
    SELECT e.k, e.nk, e.s, n.n_regionkey AS rk FROM nation_events e JOIN nation n ON n.n_nationkey = e.nk
    WHERE e.s <> e.before
), region_events AS (
    SELECT k, rk, s, lag(s, 1, 'NEW') OVER (PARTITION BY rk ORDER BY k) AS before
    FROM nation_changes WHERE rk IN (SELECT r_regionkey FROM region)
), nation_final AS (
    SELECT nk, arg_max(s, k) AS s FROM nation_changes GROUP BY nk
), region_final AS (
    SELECT rk, arg_max(s, k) AS s FROM region_events WHERE s <> before GROUP BY rk
)
SELECT 'R' || CAST(r.r_regionkey AS VARCHAR) AS run_id, coalesce(f.s, 'NEW') AS status
FROM region r LEFT JOIN region_final f ON f.rk = r.r_regionkey
UNION ALL
SELECT 'N' || CAST(n.n_nationkey AS VARCHAR), coalesce(f.s, 'NEW')
FROM nation n LEFT JOIN nation_final f ON f.nk = n.n_nationkey
UNION ALL
SELECT 'C' || CAST(c_custkey AS VARCHAR), trim(c_mktsegment) FROM customer
"""
