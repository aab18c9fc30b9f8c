"""Sections, header fields and partner profiles of live and trial documents against a plain walk of each tree."""

from __future__ import annotations

from collections import defaultdict

import brute_force as bf
import pyarrow as pa
import pytest

from tradehub.operators.sections import DOCUMENTS_AT_ONCE, in_parts, sections, with_nested_lots
from tradehub.plans import layouts
from tradehub.sources.store import VersionedTable, namespace_for


@pytest.fixture(scope="module")
def trees(spark, data_dir):
    """(table, doc_id, doc_type, root) of all parseable documents."""
    out = []
    for name in ("edi_documents", "trial_documents"):
        for r in spark.read.parquet(f"{data_dir}/{name}.parquet").select("doc_id", "doc_type", "xml").collect():
            root, error = bf.parse(r.xml, r.doc_type)
            if error is None:
                out.append((name, r.doc_id, r.doc_type, root))
    return out


def test_lineage(spark, data_dir, trees):
    want = sorted((name, doc_id, section, positions, doc_type) for name, doc_id, doc_type, root in trees
                  for section, positions, _ in bf.staged_sections(root, doc_type))
    got = sorted(tuple(r) for r in layouts.document_lineage(spark, data_dir).collect())
    assert got == want
    keys = {r[:4] for r in got}
    for name, doc_id, section, positions in keys:
        if "/" in section:
            assert (name, doc_id, section.rsplit("/", 1)[0], positions.rsplit(".", 1)[0]) in keys


def test_header_fields(spark, data_dir, trees):
    want = []
    for name, doc_id, _, root in trees:
        for path, positions, el in bf.elements(root):
            if path[0] == "Header" and len(path) > 1 and not len(el):
                want.append((name, doc_id, "/".join(path[:-1]), ".".join(map(str, positions[:-1])), path[-1], positions[-1], el.text or None))
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r) for r in layouts.stage_header_sections(spark, data_dir).collect()), key=key) == sorted(want, key=key)
    written = VersionedTable(spark, "header_sections", namespace_for(data_dir)).read()
    assert written.filter("doc_type = 944 and section = 'Header/Address'").count() > 0


def test_field_profile(spark, data_dir, trees):
    documents, texts, filled = defaultdict(int), defaultdict(list), defaultdict(set)
    for i, (_, _, doc_type, root) in enumerate(trees):
        head = {"850": "OrderHeader", "944": "HeaderDetail", "945": "ShipmentHeader", "947": "HeaderOrder"}[doc_type]
        partner = root.findtext(f"Header/{head}/TradingPartnerId") or None
        documents[doc_type, partner] += 1
        for path, _, el in bf.elements(root):
            if not len(el):
                key = (doc_type, partner, "/".join(path))
                texts[key].append(el.text or "")
                filled[key] |= {i} if el.text else set()
    want = {k: (documents[k[:2]], len(filled[k]), sum(map(bool, v)), len(set(v) - {""}), max(map(len, v))) for k, v in texts.items()}
    rows = layouts.partner_field_profile(spark, data_dir).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want and len(rows) == len(want)


# Made-up documents with layouts that no job declares.
def test_any_layout(spark):
    docs = [(1, "944", "<WarehouseTransferReceiptAdvice><OrderLevel><OrderPack><LineItem><New><Deep><References><ReferenceQual>LT</ReferenceQual>"
                       "<ReferenceID>L &amp; 1</ReferenceID></References></Deep></New></LineItem></OrderPack><LineItem><References><ReferenceQual>LT"
                       "</ReferenceQual><ReferenceID>own</ReferenceID></References></LineItem></OrderLevel></WarehouseTransferReceiptAdvice>"),
            (2, "945", "<Shipment><OrderLevel><A><B>1</B></A></OrderLevel><OrderLevel/><OrderLevel><OrderHeader/><A><B/><B>2</B></A></OrderLevel></Shipment>"),
            (3, "850", "<Order/>"), (4, "850", "<Order><Header>"), (5, "850", None), (6, None, "<Order/>"), (7, "850", "<Other/>")]
    raw = spark.createDataFrame(docs, "doc_id long, doc_type string, xml string")
    found = {(r.doc_id, r.section, r.positions): (r.staged, [(f.field, f.field_pos, f.value) for f in r.fields]) for r in sections(raw).collect()}
    assert {k[0] for k in found} == {1, 2, 3} and found[3, "", ""] == (True, [])
    assert found[2, "OrderLevel/A", "1.1"] == (False, [("B", 1, "1")])
    assert found[2, "OrderLevel/A", "3.1"] == (True, [("B", 1, None), ("B", 2, "2")])
    assert found[2, "", ""] == (True, [("OrderLevel", 2, None)])
    assert [r.nested_lots for r in with_nested_lots(raw.filter("doc_type = '944'")).collect()] == [[None, "L & 1"]]
    assert sections(raw.limit(0)).count() == 0


def test_sections_of_many_documents(spark):
    """Documents are walked a few at a time, however many come together, and none is lost between the parts."""
    parts = list(in_parts([pa.RecordBatch.from_pydict({"doc_id": list(range(n))}) for n in (0, 1000, 5)]))
    assert max(len(part) for part in parts) == DOCUMENTS_AT_ONCE
    assert [i for part in parts for i in part.column(0).to_pylist()] == [*range(1000), *range(5)]
    docs = spark.range(1000).selectExpr("id as doc_id", "'850' as doc_type", "concat('<Order><Header><A>', id, '</A></Header></Order>') as xml").coalesce(1)
    found = sections(docs).filter("section = 'Header'").selectExpr("doc_id", "fields[0].value as a").collect()
    assert sorted((r.doc_id, int(r.a)) for r in found) == [(i, i) for i in range(1000)]


# Made-up documents: some can't be read, some have no fields, and one repeats a section.
def test_fields_stay_with_their_section(spark):
    """Each section has its own fields, also beside documents and sections without any."""
    docs = [(1, "850", None), (2, "850", "<Order><A><X/><X> 1 </X></A><A><X>2</X><Y>3</Y></A></Order>"), (3, "850", "<Order/>"), (4, "850", "<Order><"),
            (5, "850", "<Order><B><C><X>4</X></C></B><X>5</X></Order>"), (5, "850", "<Order><B><C><X>4</X></C></B><X>5</X></Order>")]
    found = sections(spark.createDataFrame(docs, "doc_id long, doc_type string, xml string").coalesce(1)).collect()
    fifth = [(5, "", "", [("X", 1, "5", True)]), (5, "B", "1", []), (5, "B/C", "1.1", [("X", 1, "4", True)])]
    assert [(r.doc_id, r.section, r.positions, [tuple(f) for f in r.fields]) for r in found] == [
        (2, "", "", []), (2, "A", "1", [("X", 1, None, False), ("X", 2, " 1 ", True)]), (2, "A", "2", [("X", 1, "2", False), ("Y", 1, "3", True)]),
        (3, "", "", []), *fifth, *fifth]


# A made-up shipment with an order level inside another, and the same field name in several sections.
def test_positions_of_nested_sections(spark):
    """Only outermost order levels need an order, and each section's fields are first filled on their own."""
    xml = ("<Shipment><OrderLevel><OrderHeader/><OrderLevel><B>1</B></OrderLevel><OrderLevel><B>2</B><D><B>3</B></D></OrderLevel></OrderLevel>"
           "<OrderLevel><OrderLevel><OrderHeader/><B>4</B></OrderLevel></OrderLevel></Shipment>")
    found = sections(spark.createDataFrame([(1, "945", xml)], "doc_id long, doc_type string, xml string")).collect()
    assert [(r.section, r.positions, r.staged, [f.value for f in r.fields if f.first_filled]) for r in found] == [
        ("", "", True, []), ("OrderLevel", "1", True, []), ("OrderLevel/OrderLevel", "1.1", True, ["1"]), ("OrderLevel/OrderLevel", "1.2", True, []),
        ("OrderLevel/OrderLevel/D", "1.2.1", True, ["3"]), ("OrderLevel", "2", False, []), ("OrderLevel/OrderLevel", "2.1", False, [])]
