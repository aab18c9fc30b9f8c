"""Aggregates over document sections.

Most of these reduce children of one document (dates, references, charges,
notes).  A document is one row holding its whole tree, so they are computed
with higher-order array functions on that row: no shuffle, no grouping.
Cross-row totals (shipped quantities) use keyed windows and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradehub.functions.columns import QTY_TYPE, blank_to_null, first_where, to_qty

# Date qualifier groups of a purchase order, in the order they are reported.
DATE_GROUPS = {
    "ship_date": ["010", "10", "037", "37", "118"],
    "arrival_date": ["002", "02", "064", "64"],
    "latest_date": ["038", "38"],
    "earliest_date": ["037", "37"],
}

NOTE_LIMIT = 4000
NOTE_ELLIPSIS = " ..."


def _dated_in(quals: list[str]):
    return lambda d: d["DateTimeQualifier"].isin(quals) & d["Date"].isNotNull()


def pivot_dates(dates: Column, groups: dict[str, list[str]] = DATE_GROUPS) -> list[Column]:
    """Per group, the first dated element (document order) whose qualifier is in the group."""
    return [
        first_where(dates, _dated_in(quals), "Date").alias(name)
        for name, quals in groups.items()
    ]


def concat_references(refs: Column) -> Column:
    """``qual_id`` of each complete reference, in document order, joined by ' / '."""
    keep = F.filter(F.coalesce(refs, F.array()),
                    lambda r: (F.coalesce(r["ReferenceQual"], F.lit("")) != "")
                    & (F.coalesce(r["ReferenceID"], F.lit("")) != ""))
    joined = F.array_join(F.transform(keep, lambda r: F.concat(r["ReferenceQual"], F.lit("_"), r["ReferenceID"])), " / ")
    return blank_to_null(joined)


def concat_charges(charges: Column) -> Column:
    """Amount, percent and rate of every charge, non-null values only, joined by ' / '."""
    values = F.flatten(F.transform(F.coalesce(charges, F.array()),
                                   lambda c: F.array(c["AllowChrgAmt"], c["AllowChrgPercent"], c["AllowChrgRate"])))
    return blank_to_null(F.array_join(values, " / "))


def cap_text(text: Column, limit: int = NOTE_LIMIT, tail: str = NOTE_ELLIPSIS) -> Column:
    return F.when(F.length(text) > limit, F.concat(F.substring(text, 1, limit - len(tail)), F.lit(tail))).otherwise(text)


def merge_notes(docs: DataFrame, notes: Column) -> DataFrame:
    """One row per (document, note code): texts of the code in document order, capped."""
    codes = F.array_distinct(F.transform(F.filter(F.coalesce(notes, F.array()), lambda n: n["NoteCode"].isNotNull()),
                                         lambda n: n["NoteCode"]))
    x = docs.select("doc_id", notes.alias("_notes"), F.explode(codes).alias("note_code"))
    text = F.array_join(F.transform(F.filter("_notes", lambda n: n["NoteCode"] == F.col("note_code")),
                                    lambda n: n["Note"]), " ")
    return x.select("doc_id", "note_code", cap_text(blank_to_null(text)).alias("note"))


def shipped_totals(lines: DataFrame) -> DataFrame:
    """Shipped quantity per (document, part) and per (document, part, lot), before matching.

    ``item_total`` sums over every line of the document with the same part;
    ``lot_total`` only over those whose lot part equals the row's LT reference.
    Partial sums run map-side, so a hot part costs one row per partition.
    """
    q = lines.withColumn("_q", to_qty(F.col("ship_qty")))
    item = q.withColumn("item_total", F.sum("_q").over(Window.partitionBy("doc_id", "vendor_part")).cast(QTY_TYPE))
    lots = (q.filter(F.col("lot_part").isNotNull())
            .groupBy("doc_id", "vendor_part", "lot_part").agg(F.sum("_q").cast(QTY_TYPE).alias("lot_total"))
            .select(F.col("doc_id").alias("_d"), F.col("vendor_part").alias("_vp"), F.col("lot_part").alias("_lp"),
                    "lot_total"))
    joined = item.join(
        lots,
        (F.col("doc_id") == F.col("_d")) & F.col("vendor_part").eqNullSafe(F.col("_vp"))
        & (F.col("lt_reference") == F.col("_lp")),
        "left",
    )
    return joined.drop("_d", "_vp", "_lp", "_q")
