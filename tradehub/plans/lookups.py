"""Tiered master-data preferences, built on the generic first-hit lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.operators import lookup as lk
from tradehub.session import apply_conf
from tradehub.sources.tables import table

# Preferred cross-reference per item, in tier order.
XREF_PREFERENCE = ["GTIN", "UPC", "CUSTOMER_ITEM"]


def preferred_item_codes(xrefs: DataFrame) -> DataFrame:
    """Per item: its smallest GTIN, else UPC, else customer item code, and the tier."""
    lookup = lk.reduce_lookup(xrefs, lk.key("X", F.col("sub_type"), F.col("item_id").cast("string")),
                              F.col("cross_reference"))
    items = xrefs.select("item_id").distinct()
    tiers = [(i + 1, lk.key("X", F.lit(t), F.col("item_id").cast("string"))) for i, t in enumerate(XREF_PREFERENCE)]
    r = lk.resolve_first(items, ["item_id"], tiers, lookup, "value", "tier")
    return r.select(F.lit("item").alias("entity"), F.col("item_id").alias("entity_id"), "value", "tier")


def preferred_sites(sites: DataFrame) -> DataFrame:
    """Per account: primary ship-to site, else any ship-to flagged Y, else any ship-to, else bill-to."""
    acct = F.col("account_id").cast("string")
    lookup = (lk.reduce_lookup(sites.filter(F.col("site_use_code") == "SHIP_TO"),
                               lk.key("S", F.coalesce(F.col("ship_to_flag"), F.lit("-")), acct),
                               F.col("site_use_id"))
              .unionByName(lk.reduce_lookup(sites, lk.key("U", F.col("site_use_code"), acct), F.col("site_use_id"))))
    accounts = sites.select("account_id").distinct()
    tiers = [(1, lk.key("S", F.lit("P"), acct)), (2, lk.key("S", F.lit("Y"), acct)),
             (3, lk.key("U", F.lit("SHIP_TO"), acct)), (4, lk.key("U", F.lit("BILL_TO"), acct))]
    r = lk.resolve_first(accounts, ["account_id"], tiers, lookup, "value", "tier")
    return r.select(F.lit("account").alias("entity"), F.col("account_id").alias("entity_id"),
                    F.col("value").cast("string").alias("value"), "tier")


def priority_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred item code per item and preferred site use per account; the winning tier is kept."""
    apply_conf(spark)
    return preferred_item_codes(table(spark, data_dir, "item_xrefs")).unionByName(
        preferred_sites(table(spark, data_dir, "customer_sites")))
