"""Nested JSON export of interface rows: one JSON line per document.

Lines are nested under their header with a grouped ``collect_list`` sorted by
line position; a document's lines are bounded by its size, so no group grows
with the data.  NULL fields are written (``ignoreNullFields=false``) and a
header without lines gets ``null`` for its line list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def nest(headers: DataFrame, lines: DataFrame, key: Sequence[str], order: Sequence[str], lines_name: str) -> DataFrame:
    """Headers with their lines as an ordered array column ``lines_name``."""
    line_cols = [c for c in lines.columns if c not in key]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*line_cols).alias("_line"))
    grouped = (lines.groupBy(*key).agg(F.array_sort(F.collect_list(packed)).alias("_l"))
               .select(*key, F.transform("_l", lambda x: x["_line"]).alias(lines_name)))
    return headers.join(grouped, list(key), "left")


def to_json_lines(nested: DataFrame, doc_type: str, envelope: str) -> DataFrame:
    """(doc_type, doc_id, json) with the document under its envelope name."""
    body = F.struct(*[F.col(c) for c in nested.columns])
    return nested.select(F.lit(doc_type).alias("doc_type"), "doc_id",
                         F.to_json(F.struct(body.alias(envelope)), JSON_OPTIONS).alias("json"))


ESCAPES = {"\\": "\\\\", '"': '\\"', "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def exact_object(members: dict[str, Column]) -> Column:
    """A JSON object as text without blanks: members in the given order, each a string or null, none left out.

    Only the characters in ESCAPES are escaped, so the text is the same whatever writes it.  A member's value may also be
    JSON text already (see ``exact_array``); such names end in a colon.
    """
    def value(name: str, column: Column) -> Column:
        if not name.endswith(":"):
            column = column.cast("string")
            for plain, escaped in ESCAPES.items():
                column = F.replace(column, F.lit(plain), F.lit(escaped))
            column = F.concat(F.lit('"'), column, F.lit('"'))
        return F.concat(F.lit(f'"{name.removesuffix(":")}":'), F.coalesce(column, F.lit("null")))

    return F.concat(F.lit("{"), F.concat_ws(",", *[value(name, column) for name, column in members.items()]), F.lit("}"))


def exact_array(objects: Column) -> Column:
    """A JSON array of objects given as text."""
    return F.concat(F.lit("["), F.array_join(objects, ","), F.lit("]"))
