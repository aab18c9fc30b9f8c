"""Status roll-up through a forest of runs.

When a run's status changes from one non-NULL value to a different non-NULL
value, its parent takes the new value if the parent's own status is non-NULL
and different, and the change climbs on.  Updates target leaf runs and are
ordered by ``seq``.

A parent's change events are exactly the non-NULL values arriving from its
children, in ``seq`` order, that differ from the value before them (starting
from the parent's own status).  Parents are processed by height, so every
child's events are known before its parent's, however deep the forest is.  "Differs from the previous
value" is computed in buckets of ``seq``: a lag inside each (parent, bucket)
plus the last value of the previous bucket, so a parent with millions of
children never lands in one task.

Runs with a single child form chains.  A change passes through them as it is, except that a run which has the first arriving
status already swallows that one event.  So a whole chain is settled in one step, however long it is, and only
branching runs count for the height.

Runs on a cycle have no height.  They are found first and cut out of the forest;
a change that reaches a cycle goes round it once, until it meets a run that has
the new status already or none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def cycles(runs: DataFrame) -> DataFrame:
    """(run_id, cycle) of the runs on a cycle; the cycle is its smallest run.

    Every run jumps to its ancestor 1, 2, 4, ... levels up.  In a forest all jumps soon end above the roots;
    after as many levels as there are runs, those left have arrived on a cycle.
    """
    total = runs.count()
    jumps = _checkpoint(runs.filter(F.col("parent_id").isNotNull())
                        .select("run_id", F.col("parent_id").alias("to"), F.least("run_id", "parent_id").alias("cycle")))
    levels = 1
    while levels < 2 * total and not jumps.isEmpty():
        onward = jumps.select(F.col("run_id").alias("to"), F.col("to").alias("next"), F.col("cycle").alias("cycle_above"))
        jumps = _checkpoint(jumps.join(onward, "to").select("run_id", F.col("next").alias("to"),
                                                            F.least("cycle", "cycle_above").alias("cycle")))
        levels *= 2
    arrived = jumps.select(F.col("to").alias("run_id")).distinct()
    return jumps.join(arrived, "run_id", "left_semi").select("run_id", "cycle")


def settle_cycles(members: DataFrame, events: DataFrame) -> DataFrame:
    """(node, final) of the runs on cycles after ``events`` (node, seq, value), applied one after another.

    ``members`` has run_id, parent_id, status and cycle.  Cycles are errors in the data and short, but any number of events can
    arrive at one: they are read in order, row by row, so a task holds only the runs of its current cycle.
    """
    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, status, parent = None, {}, {}
        for batch in batches:
            done = []
            for cycle, event, node, above, value in batch[["cycle", "event", "node", "parent_id", "value"]].itertuples(index=False):
                if cycle != current:
                    done += status.items()
                    current, status, parent = cycle, {}, {}
                if not event:
                    status[node], parent[node] = value, above
                    continue
                while status[node] is not None and status[node] != value:
                    status[node], node = value, parent[node]
            yield pd.DataFrame(done, columns=["node", "final"])
        yield pd.DataFrame(list(status.items()), columns=["node", "final"])

    runs = members.select("cycle", F.lit(False).alias("event"), F.lit(None).cast("long").alias("seq"), F.col("run_id").alias("node"),
                          "parent_id", F.col("status").alias("value"))
    arriving = events.join(members.select(F.col("run_id").alias("node"), "cycle"), "node").select(
        "cycle", F.lit(True).alias("event"), F.col("seq").cast("long").alias("seq"), "node", F.lit(None).cast("string").alias("parent_id"), "value")
    rows = runs.union(arriving).repartition("cycle").sortWithinPartitions("cycle", "event", "seq")
    return rows.mapInPandas(settle, "node string, final string")


def heights(runs: DataFrame) -> DataFrame:
    """run_id, height (leaf 0) of every run of a forest."""
    edges = runs.select("run_id", "parent_id").filter(F.col("parent_id").isNotNull())
    h = runs.select("run_id", F.lit(0).alias("height"))
    while True:
        up = (edges.join(h, "run_id")
              .groupBy(F.col("parent_id").alias("run_id")).agg(F.max(F.col("height") + 1).alias("cand")))
        nh = _checkpoint(h.join(up, "run_id", "left")
                         .select("run_id", F.greatest("height", F.coalesce("cand", F.lit(0))).alias("height"),
                                 (F.coalesce("cand", F.lit(0)) > F.col("height")).alias("grew")))
        if nh.filter("grew").isEmpty():
            return nh.drop("grew")
        h = nh.drop("grew")


def changes(events: DataFrame, initial: DataFrame, bucket_size: int) -> DataFrame:
    """Events (node, seq, value) that differ from the node's previous value.

    ``initial`` gives each node's starting value (node, start).
    """
    e = events.withColumn("bucket", F.floor(F.col("seq") / bucket_size))
    inside = Window.partitionBy("node", "bucket").orderBy("seq")
    e = e.withColumn("prev_in", F.lag(F.struct("value")).over(inside))
    last = e.groupBy("node", "bucket").agg(F.max_by(F.struct("value"), "seq").alias("last"))
    last = last.withColumn("prev_bucket", F.lag("last").over(Window.partitionBy("node").orderBy("bucket")))
    e = e.join(last.select("node", "bucket", "prev_bucket"), ["node", "bucket"]).join(initial, "node", "left")
    prev = F.coalesce("prev_in", "prev_bucket", F.struct(F.col("start").alias("value")))["value"]
    return e.filter(F.col("value").isNotNull() & prev.isNotNull() & (F.col("value") != prev)).select("node", "seq", "value")


def chains(tree: DataFrame, updated: DataFrame) -> DataFrame:
    """(run_id, base, steps) of the runs with a single child: the first run below that is none of these, and how far down it is.

    Every such run jumps to its descendant 1, 2, 4, ... levels down.  Runs that are updated themselves (``run_id``) are no links.
    """
    below = tree.filter("parent_id is not null").select(F.col("run_id").alias("child"), F.col("parent_id").alias("run_id"))
    links = _checkpoint(below.groupBy("run_id").agg(F.min("child").alias("base"), F.count("*").alias("n")).filter("n = 1")
                        .join(tree, "run_id", "left_semi").join(updated, "run_id", "left_anti")
                        .select("run_id", "base", F.lit(1).alias("steps"), F.lit(True).alias("moved")))
    while not links.filter("moved").isEmpty():
        onward = links.select(F.col("run_id").alias("base"), F.col("base").alias("next"), F.col("steps").alias("more"))
        links = _checkpoint(links.join(onward, "base", "left").select(
            "run_id", F.coalesce("next", "base").alias("base"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("moved")))
    return links.drop("moved")


def stairs(links: DataFrame, tree: DataFrame) -> DataFrame:
    """(base, top, stairs) of every chain: its last run, and the steps at which the runs' own status changes on the way up."""
    order = Window.partitionBy("base").orderBy("steps")
    x = links.join(tree.select("run_id", "status"), "run_id").withColumn("before", F.lag(F.struct("status")).over(order))
    turns = F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status"))
    return x.groupBy("base").agg(F.max_by("run_id", "steps").alias("top"),
                                 F.array_sort(F.collect_list(F.when(turns, F.struct("steps", "status")))).alias("stairs"))


def climb(events: DataFrame, chain: DataFrame, longest: int) -> DataFrame:
    """(node, top, last, stop, after) of the chains above the nodes that have ``events``.

    The chain's runs below step ``stop`` (all, if null) end with the status ``last``.  If all do, the events later than ``after``
    (all, if null) leave the chain at its top.  Only as many events as a chain has stairs can be swallowed.
    """
    rank = F.row_number().over(Window.partitionBy("node").orderBy("seq"))
    mine = events.join(chain.select(F.col("base").alias("node")), "node", "left_semi")
    first = (mine.withColumn("rank", rank).filter(F.col("rank") <= longest)
             .groupBy("node").agg(F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("first")))
    total = mine.groupBy("node").agg(F.count("*").alias("total"), F.max_by("value", "seq").alias("last"))

    def step(done, stair):
        arriving = F.get(F.col("first"), done["swallowed"])["value"]
        swallowed = done["swallowed"] + F.when(stair["status"] == arriving, 1).otherwise(0)
        ends = stair["status"].isNull() | (swallowed >= F.col("total"))
        return F.when(done["stop"].isNotNull(), done).otherwise(
            F.struct(swallowed.cast("int").alias("swallowed"), F.when(ends, stair["steps"]).alias("stop")))

    x = first.join(total, "node").join(chain.withColumnRenamed("base", "node"), "node")
    x = x.withColumn("end", F.aggregate("stairs", F.struct(F.lit(0).alias("swallowed"), F.lit(None).cast("int").alias("stop")), step))
    return x.select("node", "top", "last", "end.stop", F.when(F.col("end.swallowed") > 0, F.get("first", F.col("end.swallowed") - 1)["seq"]).alias("after"))


def propagate_status(runs: DataFrame, updates: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Final status of every run after applying ``updates`` (run_id, seq, status) to leaves."""
    runs = runs.select("run_id", "parent_id", "status")
    members = runs.join(cycles(runs), "run_id")
    tree = runs.join(members, "run_id", "left_anti")
    links = chains(tree, updates.select("run_id").distinct())
    chain = _checkpoint(stairs(links, tree))
    longest = chain.agg(F.max(F.size("stairs"))).first()[0] or 0
    # A chain's parent is the parent of the run below it.
    over = chain.join(tree.select(F.col("run_id").alias("top"), F.col("parent_id").alias("over")), "top").select(F.col("base").alias("run_id"), "over", F.lit(True).alias("chained"))
    joints = (tree.join(links, "run_id", "left_anti").join(over, "run_id", "left")
              .select("run_id", F.when(F.col("chained"), F.col("over")).otherwise(F.col("parent_id")).alias("parent_id"), "status"))
    meta = _checkpoint(joints.join(heights(joints), "run_id"))
    start = meta.select(F.col("run_id").alias("node"), F.col("status").alias("start"))
    parent_of = runs.select(F.col("run_id").alias("child"), F.col("parent_id").alias("node"))
    level_of = meta.filter("status is not null").select(F.col("run_id").alias("node"), "height")
    leaf_updates = updates.select(F.col("run_id").alias("node"), "seq", F.col("status").alias("value"))
    finals = [leaf_updates.groupBy("node").agg(F.max_by("value", "seq").alias("final"))]
    arrived = []        # what reached the parents from each level, written once, with the parent's height

    def settle(events: DataFrame) -> None:
        if longest:
            events = _checkpoint(events)
            ends = _checkpoint(climb(events, chain, longest))
            finals.append(links.join(ends, links["base"] == ends["node"]).filter("stop is null or steps < stop")
                          .select(F.col("run_id").alias("node"), F.col("last").alias("final")))
            climbed = events.join(ends, "node").filter("stop is null and (after is null or seq > after)")
            events = (events.join(chain.select(F.col("base").alias("node")), "node", "left_anti")
                      .unionByName(climbed.select(F.col("top").alias("node"), "seq", "value")))
        arrived.append(_checkpoint(events.withColumnRenamed("node", "child").join(parent_of, "child").filter("node is not null")
                                   .join(level_of, "node", "left").select("node", "seq", "value", "height")))

    settle(changes(leaf_updates, start, bucket_size))
    for level in range(1, (meta.agg(F.max("height")).first()[0] or 0) + 1):
        incoming = reduce(DataFrame.unionByName, arrived).filter(F.col("height") == level).drop("height")
        out = _checkpoint(changes(incoming, start, bucket_size))
        finals.append(out.groupBy("node").agg(F.max_by("value", "seq").alias("final")))
        settle(out)
    if not members.isEmpty():
        finals.append(settle_cycles(members, reduce(DataFrame.unionByName, arrived).drop("height")))
    final = reduce(DataFrame.unionByName, finals).groupBy("node").agg(F.first("final").alias("final"))
    return (runs.join(final, runs["run_id"] == final["node"], "left")
            .select("run_id", F.when(F.col("node").isNotNull(), F.col("final")).otherwise(F.col("status")).alias("status")))
