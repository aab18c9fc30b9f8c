"""Tiered lookups: the first tier with an answer wins, row counts never grow.

Instead of one left join per tier (eight shuffles of the wide document rows
for items), every row emits one narrow *probe* per tier, ``(id, rank, key)``.
All tiers' answers sit in one lookup table reduced to one row per key, so the
probes need a single join and one grouping by id; the base rows then take the
winner with one more join.  Keys are namespaced text, so tiers with different
key shapes share the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEP = "\u0001"


def key(namespace: str, *parts: Column) -> Column:
    """Namespaced lookup key; NULL when any part is NULL or empty (never matches)."""
    missing = None
    for p in parts:
        m = p.isNull() | (p == "")
        missing = m if missing is None else (missing | m)
    return F.when(missing, F.lit(None)).otherwise(F.concat_ws(SEP, F.lit(namespace), *parts))


def reduce_lookup(df: DataFrame, key_col: Column, value: Column, order: Column | None = None) -> DataFrame:
    """One row per key: the smallest value (or the value with the smallest ``order``)."""
    x = df.select(key_col.alias("key"), value.alias("value"), (order if order is not None else value).alias("_o"))
    x = x.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    return x.groupBy("key").agg(F.min_by("value", "_o").alias("value"))


def probes(df: DataFrame, ids: Sequence[str], tiers: Sequence[tuple[int, Column]]) -> DataFrame:
    """One row per (row, tier) with a usable key: ``ids..., rank, key``."""
    arr = F.array(*[F.struct(F.lit(rank).alias("rank"), k.alias("key")) for rank, k in tiers])
    x = df.select(*ids, F.explode(arr).alias("_p"))
    return x.select(*ids, F.col("_p.rank").alias("rank"), F.col("_p.key").alias("key")).filter(F.col("key").isNotNull())


def resolve_first(df: DataFrame, ids: Sequence[str], tiers: Sequence[tuple[int, Column]], lookup: DataFrame,
                  value_name: str = "value", tier_name: str = "tier") -> DataFrame:
    """Add ``value_name`` and ``tier_name``: the answer of the lowest-ranked tier that hits.

    ``tiers`` pairs a rank with a key expression over ``df``; ``lookup`` has
    columns ``key`` and ``value`` with one row per key (see ``reduce_lookup``).
    Rows without any hit keep NULLs.  Ranks are returned as given.
    """
    hits = (probes(df, ids, tiers).join(lookup, "key")
            .groupBy(*ids)
            .agg(F.min_by(F.struct(F.col("value"), F.col("rank")), F.col("rank")).alias("_w")))
    hits = hits.select(*ids, F.col("_w.value").alias(value_name), F.col("_w.rank").alias(tier_name))
    return df.join(hits, list(ids), "left")
