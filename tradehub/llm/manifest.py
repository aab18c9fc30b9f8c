"""A Merkle manifest of a dataset: one root for all rows, and for each row a witness that it belongs to it.

Each row is a leaf.  The leaves of a source, in order of doc_id, form a tree in which every run of three nodes has one
parent; the sources' roots form such a tree too.  A tree is built by appending: a new leaf is an open subtree of its own,
and when a run of subtrees is complete, the witnesses of all leaves below them grow by their siblings.

Trees are cut into blocks of 3 ** BLOCK_LEVELS leaves, where subtrees are complete, so blocks are built in parallel,
and their roots are appended to the tree above them like leaves.  No task holds more than a block, whatever a source's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradehub.llm.tables import written

RUN = 3                        # nodes under one parent
BLOCK_LEVELS = 6               # a block has 729 leaves
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
WITNESS = "array<struct<before: string, after: string>>"


def leaf(*columns: Column) -> Column:
    """Digest of a row: each value with its length in bytes, a null as a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """One digest over all siblings of a witness, from the leaf's upwards."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(s["before"], s["after"])), ""), 256)


class GrowingTree:
    """A tree that leaves are appended to.  Each leaf's witness grows whenever later siblings complete a run."""

    def __init__(self):
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: list[list[tuple[str, range]]] = [[]]        # by level, nodes without a parent, and the leaves below them

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, digest, range(at, at + 1))

    def _add(self, level: int, digest: str, leaves: range) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, leaves))
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, leaves) in enumerate(run):
            siblings = ("".join(digests[:i]), "".join(digests[i + 1:]))
            for at in leaves:
                self.witnesses[at].append(siblings)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def root(self, levels: int) -> str:
        """Complete the last run of each level, however short; the one node then left at ``levels``."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def levels_for(nodes: int, most: int) -> int:
    """Levels up to the root of so many nodes, or up to a block's root where there are several blocks."""
    levels = 0
    while levels < most and RUN ** levels < nodes:
        levels += 1
    return levels


def numbered(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """``nodes`` with their place ``at`` in their tree, from 0, and the tree's number of nodes in ``size``.

    Rows are sorted over all tasks and numbered within each; only the numbers of rows by task and tree are added up.
    """
    part = F.shiftright("row", 33).alias("part")               # the task's number stands above the row's
    rows = written(nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                   .withColumn("row", F.monotonically_increasing_id()), "ordered-nodes").withColumn("part", part)
    whole = Window.partitionBy(tree)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(tree, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    spans = spans.select(tree, "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("size"))
    return rows.join(spans, [tree, "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows from each one that ``begins`` a block up to the next."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        done = 0
        for start in np.flatnonzero(batch.column("begins").to_numpy(zero_copy_only=False)).tolist():
            held.append(batch.slice(done, start - done))
            if sum(map(len, held)):
                yield pa.Table.from_batches(held)
            held, done = [], start
        held.append(batch.slice(done))
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def grown(digests: list[str], size: int, block_levels: int) -> tuple[GrowingTree, str]:
    tree = GrowingTree()
    for digest in digests:
        tree.append(digest)
    return tree, tree.root(levels_for(size, block_levels))


def block_roots(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The roots of blocks of ``nodes``, as nodes (tree, at, size, digest) of a smaller tree."""
    leaves = RUN ** block_levels

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            tree, at, size = (rows.column(c)[0].as_py() for c in ("tree", "at", "size"))
            root = grown(rows.column("digest").to_pylist(), size, block_levels)[1]
            yield pa.RecordBatch.from_pydict({"tree": [tree], "at": [at // leaves], "size": [-(-size // leaves)], "digest": [root]})

    rows = nodes.select("tree", F.floor(F.col("at") / leaves).alias("block"), "at", "size", "digest",
                        (F.col("at") % leaves == 0).alias("begins"))
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "at").mapInArrow(
        build, "tree string, at long, size long, digest string")


def with_witnesses(nodes: DataFrame, above: DataFrame, block_levels: int) -> DataFrame:
    """``nodes`` with their ``witness`` up to the root and the ``roots`` they are under.

    ``above`` has the same of each block's root, as (tree, at, witness, roots).  It comes first among the block's rows.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            higher, roots = (rows.column(c)[:1].combine_chunks() for c in ("witness", "roots"))
            rows = rows.slice(1)
            higher = [(s["before"], s["after"]) for s in higher[0].as_py()]
            tree, _ = grown(rows.column("digest").to_pylist(), rows.column("size")[0].as_py(), block_levels)
            siblings = [s for witness in tree.witnesses for s in witness + higher]
            offsets = np.cumsum([0] + [len(witness) + len(higher) for witness in tree.witnesses])
            before, after = (pa.array([s[side] for s in siblings], pa.string()) for side in (0, 1))
            witness = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([before, after], ["before", "after"]))
            kept = [rows.column(c).combine_chunks() for c in nodes_columns]
            yield pa.RecordBatch.from_arrays([*kept, witness, roots.take(pa.array(np.zeros(len(rows), np.int64)))],
                                             [*nodes_columns, "witness", "roots"])

    nodes_columns = nodes.columns
    own = nodes.withColumns({"block": F.floor(F.col("at") / RUN ** block_levels), "begins": F.lit(False)})
    heads = above.select("tree", F.col("at").alias("block"), "witness", "roots", F.lit(True).alias("begins"))
    rows = own.unionByName(heads, allowMissingColumns=True).repartition("tree", "block").sortWithinPartitions("tree", "block", F.asc_nulls_first("at"))
    schema = T.StructType([*nodes.schema.fields, *above.select("witness", "roots").schema.fields])
    return rows.mapInArrow(build, schema)


def levels_of(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """``nodes`` and the block roots above them, up to one node for each tree."""
    levels = [nodes]
    while True:
        levels.append(written(block_roots(levels[-1], block_levels), "block-roots"))
        if (levels[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return levels


def witnessed(levels: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    for nodes in reversed(levels[:-1]):
        above = with_witnesses(nodes, above, block_levels)
    return above


def manifest(docs: DataFrame, *carried: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(doc_id, leaf, witness, roots) of every row, with the columns ``carried``; ``roots`` are its source's root and the dataset's.

    Leaves with the same source and doc_id are ordered by digest.  Null sources form a tree of their own, which comes first,
    and null ids come first in it.  An empty dataset has no rows and no root.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = written(docs.select(source, "doc_id", leaf(*map(F.col, COLUMNS)).alias("digest"), *carried), "leaves")
    sources = levels_of(numbered(leaves, "tree", "doc_id", "digest"), block_levels)
    roots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    dataset = levels_of(numbered(roots, "tree", "source"), block_levels)
    top = dataset[-1].select("tree", "at", F.array().cast(WITNESS).alias("witness"), F.array("digest").alias("roots"))
    subtrees = written(witnessed(dataset, top, block_levels), "source-roots").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "witness", F.concat(F.array("digest"), "roots").alias("roots"))
    return witnessed(sources, subtrees, block_levels).select("doc_id", F.col("digest").alias("leaf"), "witness", "roots", *carried)


def verify_copies(docs: DataFrame, copied_text: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Whether a copy of each row is still the row that the manifest of ``docs`` was made for.

    ``copied_text`` is the column with the copy's text; the copy's other values are the row's own.
    """
    values = [F.col(c) for c in COLUMNS[:-1]]
    rows = manifest(docs.withColumn("copied_leaf", leaf(*values, F.col(copied_text))), "copied_leaf", block_levels=block_levels)
    root = F.col("roots")[1]
    rows = rows.select("doc_id", "leaf", F.col("roots")[0].alias("subroot"), root.alias("root"), witness_digest(F.col("witness")).alias("proof_sha256"),
                       folded(F.col("copied_leaf"), F.col("witness")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
