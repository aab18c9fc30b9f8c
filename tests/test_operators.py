"""Hand-built cases for the core operators: error-code precedence, winners per key, upsert and tiered lookup.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tradehub.operators import lookup as lk
from tradehub.operators import rollup

ACK = "ack_id bigint, doc_type string, level string, doc_key string, flag string, error_code string, created_at timestamp_ntz"
MISMATCH = "PRE_VALIDATION_MISMATCH_ERROR"


def _t(minute):
    return dt.datetime(2024, 5, 1, 12, minute)


def test_first_tier_wins_and_rows_never_grow(spark):
    rows = spark.createDataFrame([(1, "A", "g1"), (2, "B", None), (3, None, None), (4, "", "g2")],
                                 "id bigint, vendor string, gtin string")
    answers = spark.createDataFrame([("V", "A", "item-a"), ("V", "B", "item-b"), ("G", "g1", "item-g1"),
                                     ("G", "g2", "item-g2"), ("G", "g2", "item-g0")],
                                    "kind string, code string, item string")
    # Answers keyed the way ``lk.key`` builds probe keys: namespace, separator, code.
    lookup = lk.reduce_lookup(answers, F.concat_ws(lk.SEP, F.col("kind"), F.col("code")), F.col("item"))
    tiers = [(1, lk.key("V", F.col("vendor"))), (2, lk.key("G", F.col("gtin")))]
    out = lk.resolve_first(rows, ["id"], tiers, lookup, "item", "tier")
    got = {r["id"]: (r["item"], r["tier"]) for r in out.collect()}
    # Row 1 hits both tiers, tier 1 wins; an empty vendor never matches, so row 4 falls to tier 2,
    # where two answers share a key and the smallest is kept.
    assert got == {1: ("item-a", 1), 2: ("item-b", 1), 3: (None, None), 4: ("item-g0", 2)}
    assert out.count() == rows.count()


def test_tiered_rules_report_every_failure_and_gate_later_tiers(spark):
    from tradehub.operators import rules
    df = spark.createDataFrame([(1, None, None, "x"), (2, "s", None, None), (3, "s", "d", None), (4, "s", "d", "x")],
                               "id int, shipment string, ship_date string, part string")
    header = [rules.Rule("SHIPMENT_ID", F.col("shipment").isNull(), "Shipment id is missing"),
              rules.Rule("SHIP_DATE", F.col("ship_date").isNull(), "Ship date is missing")]
    line = [rules.Rule("PART", F.col("part").isNull(), "Part is missing")]
    fails = rules.failed_rules([header, line])
    out = {r["id"]: (r["f"], r["m"], r["c"]) for r in df.select(
        "id", fails.alias("f"), rules.messages([header, line]).alias("m"), rules.error_code(fails).alias("c")).collect()}
    assert out == {
        1: (["SHIPMENT_ID", "SHIP_DATE"], "Shipment id is missing | Ship date is missing | ", "PRE_VALIDATION_ERROR"),
        2: (["SHIP_DATE"], "Ship date is missing | ", "PRE_VALIDATION_ERROR"),
        3: (["PART"], "Part is missing | ", "PRE_VALIDATION_ERROR"),
        4: ([], None, None),
    }


def test_status_rollup_climbs_and_stops_on_cycles(spark):
    from tradehub.operators.rollup import propagate_status
    runs = spark.createDataFrame(
        [("R", None, "NEW"), ("N1", "R", "NEW"), ("N2", "R", "NEW"), ("C1", "N1", "NEW"), ("C2", "N1", "NEW"),
         ("C3", "N2", "NEW"), ("X", "Y", "NEW"), ("Y", "X", "NEW"), ("Z", "X", "NEW")],
        "run_id string, parent_id string, status string")
    updates = spark.createDataFrame([("C1", 1, "A"), ("C2", 2, "A"), ("C3", 3, "B"), ("Z", 4, "Q")],
                                    "run_id string, seq bigint, status string")
    got = {r["run_id"]: r["status"] for r in propagate_status(runs, updates).collect()}
    # C2 finds N1 already at A, so nothing climbs; C3 moves N2 and then R to B.  X and Y form a
    # cycle: the change of Z goes round it once and stops.
    assert got == {"R": "B", "N1": "A", "N2": "B", "C1": "A", "C2": "A", "C3": "B", "X": "Q", "Y": "Q",
                   "Z": "Q"}


def test_units_and_quantities_from_dirty_text(spark):
    from decimal import Decimal

    from tradehub.functions.columns import ORDER_UOM_MAP, normalize_uom, to_qty
    df = spark.createDataFrame([("ca ", "012"), (" lb", "1O"), ("Lb", " 5 "), ("EA", "-3.5"), (None, None), ("cs", "")],
                               "uom string, qty string")
    out = [tuple(r) for r in df.select(normalize_uom(F.col("uom")), normalize_uom(F.col("uom"), ORDER_UOM_MAP),
                                       to_qty(F.col("qty"))).collect()]
    assert out == [("CS", "CS", Decimal("12.000000")), ("LBS", "LB", None), ("LBS", "LB", Decimal("5.000000")),
                   ("EA", "EA", Decimal("-3.500000")), (None, None, None), ("CS", "CS", None)]


def test_many_events_at_one_cycle(spark):
    members = spark.createDataFrame([("a", "b", "S0", "a"), ("b", "a", "S0", "a"), ("c", "d", "S0", "c"), ("d", "c", None, "c")],
                                    "run_id string, parent_id string, status string, cycle string")
    events = spark.range(30_001).selectExpr("if(id % 2 = 0, 'a', 'c') as node", "30001 - id as seq", "concat('S', id) as value")
    settled = rollup.settle_cycles(members, events)
    assert dict(settled.collect()) == {"a": "S0", "b": "S0", "c": "S1", "d": None}
    # Events are read as a stream of rows, not gathered by cycle.
    assert "FlatMapCoGroups" not in settled._jdf.queryExecution().optimizedPlan().toString()
