"""How far the word use of each source is from every other source of its language.

The counts of a group (language and source) form a segment tree over the ids of its language's terms.  The trees are
hash-consed: a subtree of counts that occurs in several groups, or several times in one, is a single node.  Two groups
are compared by walking both trees at once from the top.  A pair of nodes that turns up again is not walked again: it is
remembered how often it occurs, and priced once.

Term ids are cut into segments of about SEGMENT_TERMS, and sources into blocks of about BLOCK_SOURCES, so a task holds a
small part of a language, however many terms and sources there are.  The prices of all segments are added up.

Terms are runs of letters and characters outside ASCII, with A-Z in lower case.  A null text, language or source counts as
empty.  Rows count as documents, repeated ones too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradehub.llm.tables import written
from tradehub.sources.tables import table

MIN_DOCUMENTS = 3              # a term is kept when so many documents of its language have it
SCALE = 1_000_000_000          # shares of a term are whole billionths
LISTED_TERMS = 200
SEGMENT_TERMS = 4096
BLOCK_SOURCES = 32
HELD_TERMS = 500_000           # counts a task holds before it hands them on
_LETTERS = bytes(c if c >= 128 else c | 32 if 65 <= c <= 90 or 97 <= c <= 122 else 32 for c in range(256))


def text_terms(text: str) -> list[bytes]:
    return text.encode().translate(_LETTERS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents, added up within tasks only."""
    def rows_of(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, found) in held.items():
            names = (pa.array([name], pa.string()).take(pa.array(np.zeros(len(counts), np.int64))) for name in (lang, source))
            columns = [*names, pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64()),
                       pa.array([found[term] for term in counts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts, found = held[lang, source]
                terms = text_terms(text)
                counts.update(terms)
                found.update(set(terms))
            if sum(len(counts) for counts, _ in held.values()) > HELD_TERMS:
                yield from rows_of(held)
                held.clear()
        yield from rows_of(held)

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """(lang, source, term, n, total, first): counts of the kept terms; ``first`` marks one row of each term."""
    term = Window.partitionBy("lang", "term")
    counts = (term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (counts.withColumn("first", F.row_number().over(term.orderBy("source")) == 1)
            .withColumns({"total": F.sum("n").over(term), "docs": F.sum("docs").over(term)})
            .where(F.col("docs") >= min_documents).select("lang", "source", "term", "n", "total", "first"))


def group_sizes(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, terms, size, lang_size) of every group; sizes are occurrences plus one for each kept term."""
    langs = counts.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_n"))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["n", "terms", "lang_n"])
    return groups.select("lang", "source", "terms", (F.col("n") + F.col("terms")).alias("size"),
                         (F.col("lang_n") + F.col("terms")).alias("lang_size"))


def share(n: Column, size: Column) -> Column:
    """The smoothed share of a term in billionths, plus one."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SCALE), size.cast("decimal(20,0)")) + 1


def shares(n: np.ndarray, size: int) -> np.ndarray:
    """As ``share``; divided three digits at a time, as the scaled count may not fit 64 bits."""
    whole, rest = np.divmod(n + 1, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole + 1


class SegmentTrees:
    """Hash-consed segment trees over the rows of ``counts``, which has a power of two of columns."""

    def __init__(self, counts: np.ndarray):
        self.counts, nodes = np.unique(counts, return_inverse=True)
        nodes, self.levels, kinds = nodes.reshape(counts.shape), [], len(self.counts)
        while nodes.shape[1] > 1:
            pairs = nodes[:, ::2] * kinds + nodes[:, 1::2]
            known, nodes = np.unique(pairs, return_inverse=True)
            self.levels.append((kinds, *np.divmod(known, kinds)))
            nodes, kinds = nodes.reshape(pairs.shape), len(known)
        self.roots = nodes[:, 0]

    def meet(self, tree: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Different pairs of counts at the same place of ``tree`` and each other tree: (index in ``others``, count, its count, places)."""
        pair, places = np.arange(len(others)), np.ones(len(others), np.int64)
        a, b = np.full(len(others), self.roots[tree]), self.roots[others]
        for kinds, left, right in reversed(self.levels):
            below = (np.tile(pair, 2) * kinds + np.concatenate([left[a], right[a]])) * kinds + np.concatenate([left[b], right[b]])
            below, at = np.unique(below, return_inverse=True)
            places = np.bincount(at, np.tile(places, 2)).astype(np.int64)
            below, b = np.divmod(below, kinds)
            pair, a = np.divmod(below, kinds)
        return pair, self.counts[a], self.counts[b], places


def count_matrix(groups: pd.DataFrame, terms: pd.DataFrame, kinds: int) -> np.ndarray:
    """Counts by group and term, common terms first, so that rare ones share subtrees; places without a term have -1.

    Of the segment's ``kinds`` terms, those that no group here has come last.
    """
    order = terms.drop_duplicates("term").sort_values(["total", "term"], ascending=[False, True])["term"]
    counts = np.full((len(groups), 1 << max(kinds - 1, 0).bit_length()), -1, np.int64)
    counts[:, :kinds] = 0
    counts[pd.Index(groups["source"]).get_indexer(terms["source"]), pd.Index(order).get_indexer(terms["term"])] = terms["n"]
    return counts


def segment_divergences(rows: pd.DataFrame) -> pd.DataFrame:
    """(lang, source, other, value) over one segment of terms, between the sources of two blocks or within one.

    Rows without a term name the groups, with their size, and have the segment's number of terms in ``total``.
    """
    groups = rows[rows["term"].isna()].drop_duplicates("source").reset_index(drop=True)
    trees = SegmentTrees(count_matrix(groups, rows[rows["term"].notna()], int(groups["total"].iloc[0])))
    names, sizes, blocks = groups["source"].to_numpy(), groups["size"].tolist(), groups["own"].to_numpy()
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    found = []
    for a in np.flatnonzero(blocks == low).tolist():
        others = np.flatnonzero(blocks == high)
        others = others[others > a] if low == high else others
        if not len(others):
            continue
        pair, n, other_n, places = trees.meet(a, others)
        places = np.where(n < 0, 0, places)
        size = np.array([sizes[b] for b in others.tolist()], np.int64)[pair]
        p, q = shares(n.clip(0), max(sizes[a], 1)), shares(other_n.clip(0), size.clip(1))
        for names_a, names_b, against in ((names[a], names[others], q), (names[others], names[a], p)):
            value = np.zeros(len(others), np.int64)
            np.add.at(value, pair, (p - q) ** 2 // against * places)
            found.append(pd.DataFrame({"source": names_a, "other": names_b, "value": value}))
    out = pd.concat(found) if found else pd.DataFrame({"source": [], "other": [], "value": []})
    return out.assign(lang=rows["lang"].iloc[0])[["lang", "source", "other", "value"]].astype(dict.fromkeys(["lang", "source", "other"], object))


def source_divergences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, other, value) for every two sources of a language."""
    parts = groups.groupBy("lang").agg(
        F.ceil(F.greatest(F.max("terms"), F.lit(1)) / SEGMENT_TERMS).cast("int").alias("segments"),
        F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("blocks"))
    counted = counts.join(parts, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "segments").cast("int").alias("segment"), "blocks", "source", "term", "n", "total", "first")
    kinds = counted.groupBy("lang", "segment").agg(F.count_if("first").alias("total"))
    named = groups.join(parts, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)).alias("segment"), "blocks", "source", "size")
    named = named.join(kinds, ["lang", "segment"], "left").fillna(0, "total")
    rows = named.unionByName(counted.drop("first"), allowMissingColumns=True).withColumn("own", F.pmod(F.xxhash64("source"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "other")
    found = rows.groupBy("lang", "segment", "low", "high").applyInPandas(
        segment_divergences, "lang string, source string, other string, value long")
    return found.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def typical_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, term, value) of the terms that a source uses more than its language does."""
    rows = counts.join(groups, ["lang", "source"]).withColumns(
        {"p": share(F.col("n"), F.col("size")), "q": share(F.col("total"), F.col("lang_size"))}).where("p > q")
    return rows.select("lang", "source", "term", F.expr("(p - q) * (p - q) div q").alias("value"))


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, listed: int = LISTED_TERMS) -> DataFrame:
    """Per language and source, the other sources by divergence (part ``pair``) and its most typical terms (part ``term``)."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = written(kept_terms(docs, min_documents), "term-counts")
    groups = written(group_sizes(docs, counts), "term-groups")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str, item: str) -> DataFrame:
        rows = rows.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value")
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(source_divergences(counts, groups), "pair", "other").unionByName(
        ranked(typical_terms(counts, groups), "term", "term").where(F.col("rank") <= listed))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources of a language write alike, and which terms set each source apart."""
    return audit(table(spark, data_dir, "documents"))
