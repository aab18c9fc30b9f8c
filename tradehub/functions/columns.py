"""Small column helpers over built-in functions; no Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QTY_TYPE = "decimal(28,6)"

# Unit codes that documents send and the codes the consumer expects.
UOM_MAP = {"CA": "CS", "LB": "LBS"}
# Purchase orders map only cases.
ORDER_UOM_MAP = {"CA": "CS"}


def blank_to_null(c: Column) -> Column:
    """Empty text counts as missing."""
    return F.when(c == "", F.lit(None)).otherwise(c)


def to_qty(c: Column) -> Column:
    """Text quantity as decimal(28,6); NULL when it does not convert."""
    return c.try_cast(QTY_TYPE)


def concat_skip_nulls(*cols: Column) -> Column:
    """Concatenate, skipping NULLs; NULL when every part is NULL or empty."""
    return blank_to_null(F.concat_ws("", *cols))


def normalize_uom(c: Column, mapping: dict[str, str] = UOM_MAP) -> Column:
    """Upper-cased, trimmed unit mapped to the target code; others pass through."""
    u = F.upper(F.trim(c))
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, u), u)


def first_where(arr: Column, pred, field: str | None = None) -> Column:
    """First element of an array (document order) matching ``pred``; NULL if none."""
    hit = F.try_element_at(F.filter(arr, pred), F.lit(1))
    return hit[field] if field else hit


def is_integer_text(c: Column) -> Column:
    return c.rlike(r"^\s*[+-]?\d+\s*$")


def offset_text(seconds: Column) -> Column:
    """A UTC offset in seconds written as +hh:mm or -hh:mm."""
    a = F.abs(seconds)
    return F.concat(
        F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad((a / 3600).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(((a % 3600) / 60).cast("int").cast("string"), 2, "0"),
    )
