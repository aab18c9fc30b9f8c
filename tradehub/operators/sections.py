"""Sections and fields of documents of any layout, whether the jobs know their elements or not.

``shred`` reads the declared elements of each document type.  Here the tree is walked as it is: every element that has
child elements is a section, and every element without any is a field of the section that holds it.  A document gives one
row per section, in one pass over the rows and without a shuffle.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradehub.operators.doc_schemas import ROOTS
from tradehub.operators.shred import HEADER_KEY_PATHS

FIELD_TYPES = {"field": pa.string(), "field_pos": pa.int32(), "value": pa.string(), "first_filled": pa.bool_()}
FIELD = "struct<field: string, field_pos: int, value: string, first_filled: boolean>"
SECTION_COLUMNS = f"partner string, section string, positions string, staged boolean, fields array<{FIELD}>"

DOCUMENTS_AT_ONCE = 64      # documents whose sections are held in memory together


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most DOCUMENTS_AT_ONCE."""
    for batch in batches:
        for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
            yield batch.slice(start, DOCUMENTS_AT_ONCE)


def parsed_root(xml: str | None, doc_type: str) -> ET.Element | None:
    """The root element of a well-formed document of the right kind, else None."""
    try:
        root = ET.fromstring(xml or "")
    except ET.ParseError:
        return None
    return root if root.tag == ROOTS.get(doc_type) else None


def document_sections(root: ET.Element, doc_type: str, columns: tuple[list, ...]) -> Iterator[tuple]:
    """(section, positions, staged, end) of the root, whose section is empty, and of each section below it, parents first.

    Its own fields are added to ``columns``, one list for each of FIELD_TYPES, and ``end`` is where they end there.
    """
    names, numbers, values, firsts = columns
    filled = defaultdict(set)       # by section, the names of its fields that had text so far
    waiting = [(root, "", "", True)]
    while waiting:
        element, section, positions, staged = waiting.pop()
        seen, filled_here, inner = {}, filled[section], []
        for child in element:
            name = child.tag
            seen[name] = number = seen.get(name, 0) + 1
            if len(child):
                # Shipments are staged by order: an order level without an order is left out, with all it holds.
                unordered = doc_type == "945" and not section and name == "OrderLevel" and child.find("OrderHeader") is None
                inner.append((child, f"{section}/{name}" if section else name, f"{positions}.{number}" if section else str(number),
                              staged and not unordered))
            else:
                value = child.text or None
                names.append(name)
                numbers.append(number)
                values.append(value)
                firsts.append(value is not None and name not in filled_here)
                if value is not None:
                    filled_here.add(name)
        yield section, positions, staged, len(names)
        waiting += reversed(inner)


def sections(docs: DataFrame) -> DataFrame:
    """One row per section of every parseable document, with the columns of ``docs`` but for the text.

    ``section`` and ``positions`` name the elements from below the root down to the section, and the place of each among its
    siblings of that name; for the root both are empty.  ``fields`` has the section's own fields in document order, with a
    null value where one is empty.  ``first_filled`` marks the first one of a path that has text in its document.
    """
    kept = [c for c in docs.columns if c != "xml"]
    added = T._parse_datatype_string(SECTION_COLUMNS)
    types = [pa.string(), pa.string(), pa.string(), pa.bool_()]
    names = added.names

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            of, rows, fields = [], [], tuple([] for _ in FIELD_TYPES)
            for i, (xml, doc_type) in enumerate(zip(batch.column("xml").to_pylist(), batch.column("doc_type").to_pylist(), strict=True)):
                root = parsed_root(xml, doc_type)
                if root is not None:
                    partner = root.findtext("/".join(HEADER_KEY_PATHS[doc_type]["partner"])) or None
                    found = [(partner, *section) for section in document_sections(root, doc_type, fields)]
                    of += [i] * len(found)
                    rows += found
            *columns, ends = zip(*rows, strict=True) if rows else [()] * len(names)
            values = [pa.array(column, kind) for column, kind in zip(fields, FIELD_TYPES.values(), strict=True)]
            lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.StructArray.from_arrays(values, names=list(FIELD_TYPES)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(of, pa.int64())) for c in kept]
                + [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)] + [lists], [*kept, *names])

    return docs.mapInArrow(walk, T.StructType([docs.schema[c] for c in kept] + added.fields))


def nested_lot(line: ET.Element) -> str | None:
    """The first lot reference anywhere inside a receipt line, but for those directly under it."""
    for child in line:
        for reference in child.iter("References"):
            if reference is not child and reference.findtext("ReferenceQual") == "LT":
                return reference.findtext("ReferenceID") or None
    return None


def with_nested_lots(receipts: DataFrame) -> DataFrame:
    """Receipt documents with ``nested_lots``: for each line, direct ones before packed ones, the lot named deeper inside it."""
    schema = T.StructType(receipts.schema.fields + [T.StructField("nested_lots", T.ArrayType(T.StringType()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            lots = []
            for xml in batch.column("xml").to_pylist():
                root = parsed_root(xml, "944")
                lines = [] if root is None else root.findall("OrderLevel/LineItem") + root.findall("OrderLevel/OrderPack/LineItem")
                lots.append([nested_lot(line) for line in lines])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lots, pa.list_(pa.string()))], schema.names)

    return receipts.mapInArrow(find, schema)
