"""Near-duplicate documents: components of the graph that links texts with a word-shingle Jaccard similarity of 0.75.

The join uses PartEnum signatures (Arasu, Ganti and Kaushik, Efficient Exact Set-Similarity Joins).  Sets are grouped
into bands of similar size.  Two similar sets of a band differ in at most K shingles, so if the domain of shingles is cut
into more than K / 2 parts, some part has one difference at most.  Each part is cut into three again, and two of the three
are then equal: a hash of the content of each two is a signature, and similar sets share one.  Where empty parts could leave
a pair without a common signature, sets sign with every shingle as well.

Steps, each over all documents that are left:
1. Equal sets are combined; only one document of each goes on.
2. A document without enough shingles that occur elsewhere can't be similar to any other and is done.  A sample of each
   set tells the clear cases (with a chance of error below 1e-9), the whole sets decide the rest.
3. Documents that share a signature form candidate groups, found by union-find.
4. Within a group, blocks of at most BLOCK_DOCS documents are compared exactly, block against block.  A block pair reports
   just enough links to connect what it found, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradehub.llm.components import connected_components
from tradehub.llm.shingles import mix, shingle_hashes
from tradehub.llm.tables import row_key, temporary, written
from tradehub.sources.tables import table

PERCENT = 75                 # least similarity: 100 * common >= PERCENT * union
SAMPLED = 32                 # sampled shingles of a set: this many to four times as many
ERROR_CHANCE = 1e-9
SPARE_PARTS = 1.2            # parts of the domain, as a multiple of those needed if none were empty
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1 << 19
FEATURES_AT_ONCE = 4096
SMALL_GROUP = 16             # groups of so many sets are compared many at a time
PORTION_SHINGLES = 1 << 20   # shingles that are compared together then
ROWS_PER_BUCKET = 200_000
PORTIONS = 4                 # portions in which shingles and signatures are looked up in other sets, which bounds the disk that shuffles take
SETS_AT_ONCE = 1.5           # sets that are sent to comparisons at a time, as a multiple of all sets, for the same reason


def _level(size: float) -> int:
    """Sets of this size sample the shingles whose hash ends in so many zero bits."""
    return max(0, math.floor(math.log2(max(size, 1) / SAMPLED)))


def _sample(hashes: np.ndarray, level: int) -> np.ndarray:
    return hashes[(hashes & np.uint64((1 << level) - 1)) == 0]


@lru_cache(maxsize=4096)
def least_shared(sampled: int) -> int:
    """Fewest shared shingles among ``sampled`` ones that a set with a similar partner shows, but for ERROR_CHANCE."""
    share, total = PERCENT / 100, 0.0
    for k in range(sampled + 1):
        total += math.comb(sampled, k) * share ** k * (1 - share) ** (sampled - k)
        if total > ERROR_CHANCE:
            return k
    return sampled


def size_bands() -> np.ndarray:
    """Largest set size of each band; similar sets lie in the same band or in neighbouring ones."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, (ends[-1] + 1) * 100 // PERCENT))
    return np.array(ends)


BANDS = size_bands()


def signatures(hashes: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set, for its own size band and for the next if a similar larger set can lie there."""
    size, out = len(hashes), []
    band = int(np.searchsorted(BANDS, size))
    for b in (band, band + 1):
        if b > band and size * 100 < PERCENT * (int(BANDS[band]) + 1):
            continue
        allowed = 2 * int(BANDS[b]) * (100 - PERCENT) // (100 + PERCENT)
        parts = math.ceil(SPARE_PARTS * (allowed // 2 + 1))
        third = (mix(hashes + np.uint64(0x632BE59BD9B4E019)) % np.uint64(3 * parts)).astype(np.int64)
        content, filled = np.zeros(3 * parts, np.uint64), np.zeros(3 * parts, bool)
        np.add.at(content, third, mix(hashes))
        filled[third] = True
        content, filled = content.reshape(-1, 3), filled.reshape(-1, 3)
        salt = mix(np.array([b + 1], dtype=np.uint64))
        names = mix(np.arange(3 * parts, dtype=np.uint64) + salt).reshape(-1, 3)       # named by the third that is left out
        signs = mix(mix(content[:, [1, 2, 0]] + names) + content[:, [2, 0, 1]])
        out.append(signs[filled[:, [1, 2, 0]] | filled[:, [2, 0, 1]]])
        # So many differences could spoil every signature.
        if np.minimum(filled.sum(axis=1), 2).sum() <= allowed:
            out.append(mix(hashes ^ salt))
    return np.concatenate(out)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n, digest, tested, shown): set size and digest, and samples of the set.

    ``tested`` hashes are looked for in other sets; ``shown`` has all that a set of similar size may test.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, tested, shown = [], [], [], []
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py())
                size = len(hashes)
                sizes.append(size)
                digests.append(np.array([mix(hashes).sum(), mix(hashes ^ np.uint64(0x5555)).sum()], np.uint64).tobytes())
                tested.append(_sample(hashes, _level(size * 100 / PERCENT)).view(np.int64))
                shown.append(_sample(hashes, _level(size * PERCENT / 100)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(tested, pa.list_(pa.int64())), pa.array(shown, pa.list_(pa.int64()))],
                ["doc_id", "n", "digest", "tested", "shown"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n long, digest binary, tested array<long>, shown array<long>")


def promising(representatives: DataFrame) -> DataFrame:
    """The doc_ids whose sampled shingles occur in other documents often enough for a similar partner."""
    common = (representatives.select(F.explode("shown").alias("hash")).groupBy("hash").agg(F.count("*").alias("docs"))
              .where("docs > 1").select("hash"))
    shared = (representatives.select("doc_id", F.explode("tested").alias("hash")).join(common, "hash", "left_semi")
              .groupBy("doc_id").agg(F.count("*").alias("shared")))
    needed = F.array(*[F.lit(least_shared(n)) for n in range(8 * SAMPLED)])      # larger samples don't occur by chance
    return (representatives.select("doc_id", F.size("tested").alias("sampled")).join(shared, "doc_id")
            .where(F.col("shared") >= F.coalesce(F.get(needed, F.col("sampled")), F.lit(0))).select("doc_id"))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n, hashes): the whole shingle set of each document."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(text.as_py()).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, found), pa.int64()),
                                              pa.array(found, pa.list_(pa.int64()))], ["doc_id", "n", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, n long, hashes array<long>")


def with_partners(sets: DataFrame) -> DataFrame:
    """The sets of which at least PERCENT percent occur in other sets; no other set can have a similar one."""
    rows, found = sets.select("doc_id", F.explode("hashes").alias("hash")), []
    for i in range(PORTIONS):
        portion = rows.where(F.pmod("hash", F.lit(PORTIONS)) == i)
        common = portion.groupBy("hash").agg(F.count("*").alias("docs")).where("docs > 1").select("hash")
        found.append(written(portion.join(common, "hash", "left_semi").groupBy("doc_id").agg(F.count("*").alias("shared")), "shared-shingles"))
    shared = reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(F.sum("shared").alias("shared"))
    return sets.join(shared, "doc_id").where(F.col("shared") * 100 >= F.col("n") * PERCENT).drop("shared")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """(node, component): groups of documents connected by common signatures."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(np.asarray(x.as_py(), np.int64).view(np.uint64)).view(np.int64) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "signatures"])

    with temporary(sets.select("doc_id", "hashes").mapInArrow(sign, "doc_id long, signatures array<long>"), "signatures") as signed:
        rows, links = signed.select("doc_id", F.explode("signatures").alias("signature")), []
        for i in range(PORTIONS):
            portion = rows.where(F.pmod("signature", F.lit(PORTIONS)) == i)
            first = portion.groupBy("signature").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
            links.append(written(portion.join(first.drop("last"), "signature").select("first", "doc_id").distinct(), "candidate-links"))
    return connected_components(reduce(DataFrame.unionByName, links))


def in_blocks(members: DataFrame, buckets: int) -> DataFrame:
    """``members`` (component, n, doc_id) with their block: by size, about BLOCK_SHINGLES shingles each.

    Weights are summed by hash bucket first, so no task numbers all documents of a large group.
    """
    dealt = members.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))).withColumn(
        "weight", F.greatest("n", F.lit(BLOCK_SHINGLES // BLOCK_DOCS)))
    before = Window.partitionBy("component").orderBy("n", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("component", "n", "bucket").agg(F.sum("weight").alias("sum")).withColumn(
        "start", F.coalesce(F.sum("sum").over(before), F.lit(0))).drop("sum")
    within = Window.partitionBy("component", "n", "bucket").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.col("start") + F.coalesce("inside", F.lit(0))
    return (dealt.withColumn("inside", F.sum("weight").over(within)).join(starts, ["component", "n", "bucket"])
            .select(*members.columns, F.floor(weight / BLOCK_SHINGLES).alias("block")))


def block_pairs(sets: DataFrame, groups: DataFrame, percent: float = PERCENT) -> DataFrame:
    """(component, i, j, doc_id): which documents meet in which comparison.

    Each group is cut into blocks by size; only blocks that can hold sets of similar size meet.
    """
    grouped = sets.select("doc_id", "n").join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    members = written(in_blocks(grouped, 16 + groups.count() // ROWS_PER_BUCKET), "group-members")
    blocks = members.groupBy("component", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    pairs = (blocks.toDF("component", "i", "least_i", "most_i").join(blocks.toDF("component", "j", "least_j", "most_j"), "component")
             .where((F.col("i") <= F.col("j")) & (F.col("most_i") * 100 >= F.col("least_j") * percent)).select("component", "i", "j"))
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    return members.join(sides, ["component", "block"]).select("component", "i", "j", "doc_id")


def linked(sets: list[np.ndarray], percent: float = PERCENT) -> np.ndarray:
    """For each set the first set of those that similarity links connect it with, here."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, feature, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    keep = times[feature] > 1
    owner, feature = owner[keep], number[feature[keep]]
    order = np.argsort(feature, kind="stable")
    owner, feature = owner[order], feature[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(number[-1]) + 1, FEATURES_AT_ONCE):
        a, b = np.searchsorted(feature, [first, first + FEATURES_AT_ONCE])
        has = np.zeros((len(sets), min(FEATURES_AT_ONCE, int(number[-1]) + 1 - first)), dtype=np.float32)
        has[owner[a:b], feature[a:b] - first] = 1
        common += has @ has.T
    similar = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    np.fill_diagonal(similar, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(similar, first[None, :], len(sets)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == first).all():
            return first
        first = lower


def linked_in_groups(values: np.ndarray, starts: np.ndarray, group: np.ndarray, percent: float = PERCENT) -> np.ndarray:
    """``linked`` for many small groups at once: for each set the first set of its group that links connect it with.

    The sets lie one after another in ``values``, from ``starts`` on, and may repeat a value; ``group`` ascends from 0.
    """
    owner = np.repeat(np.arange(len(group)), np.diff(starts, append=len(values)))
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(group.astype(np.min_scalar_type(len(group)))[owner[order]], kind="stable")]
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], (values[1:] != values[:-1]) | (group[owner[1:]] != group[owner[:-1]])))
    keep = new | np.concatenate(([True], owner[1:] != owner[:-1]))
    run, owner = np.cumsum(new)[keep], owner[keep]
    sizes, members = np.bincount(owner, minlength=len(group)), np.bincount(group)
    least, table = np.cumsum(members) - members, np.cumsum(members ** 2) - members ** 2
    common = np.zeros(int((members ** 2).sum()), np.int64)         # a square of counts for each group
    rows, distance = np.arange(len(owner)), 1
    while len(rows := rows[rows + distance < len(owner)]) and len(rows := rows[run[rows] == run[rows + distance]]):
        a, b = owner[rows], owner[rows + distance]
        own = group[a]
        common += np.bincount(table[own] + (a - least[own]) * members[own] + b - least[own], minlength=len(common))
        distance += 1
    pairs = np.flatnonzero(common)
    own = np.searchsorted(table, pairs, side="right") - 1
    a, b = np.divmod(pairs - table[own], members[own]) + least[own]
    similar = 100 * common[pairs] >= percent * (sizes[a] + sizes[b] - common[pairs])
    a, b, first = a[similar], b[similar], np.arange(len(group))
    while (first[a] != first[b]).any():
        lower = np.minimum(first[a], first[b])
        np.minimum.at(first, a, lower)
        np.minimum.at(first, b, lower)
    return first


def in_portions(weights: np.ndarray, portion: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that follow each other and together weigh about a portion, or are one heavier row."""
    number = (np.cumsum(weights) - weights) // portion
    cuts = [0, *(np.flatnonzero(number[1:] != number[:-1]) + 1).tolist(), len(weights)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def joined_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All sets one after another, and where each begins."""
    sizes = np.array([len(s) for s in sets])
    return np.concatenate(sets), np.cumsum(sizes) - sizes


def links_of(group: np.ndarray, sets: list, percent: float, shingles: Callable[[list], tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Links that connect the similar rows of each group; rows of a group follow each other."""
    begins = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    members = np.diff(begins, append=len(group))
    small = members <= SMALL_GROUP
    for begin, size in zip(begins[~small].tolist(), members[~small].tolist(), strict=True):
        values, starts = shingles(sets[begin:begin + size])
        first = linked([np.unique(s) for s in np.split(values, starts[1:])], percent)
        yield from ((begin + f, begin + i) for i, f in enumerate(first.tolist()) if f != i)
    begins, members = begins[small], members[small]
    weights = np.add.reduceat([len(s) for s in sets] + [0], np.stack([begins, begins + members], axis=1).ravel())[::2] if len(begins) else begins
    for a, b in in_portions(weights, PORTION_SHINGLES):
        own = np.repeat(np.arange(b - a), members[a:b])
        rows = np.arange(len(own)) + np.repeat(begins[a:b] - (np.cumsum(members[a:b]) - members[a:b]), members[a:b])
        first = linked_in_groups(*shingles([sets[i] for i in rows.tolist()]), own, percent)
        other = np.flatnonzero(first != np.arange(len(first)))
        yield from zip(rows[first[other]].tolist(), rows[other].tolist(), strict=True)


def similar_documents(sets: DataFrame, meetings: DataFrame, percent: float = PERCENT,
                      shingles: Callable[[list], tuple[np.ndarray, np.ndarray]] = joined_sets) -> DataFrame:
    """Links (a, b) that connect the similar documents of every block pair.

    ``shingles`` makes sets of shingles from values of the last column of ``sets``: all in one array, and where each begins.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, held = ["component", "i", "j"], []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            ids, group = rows["doc_id"].to_numpy(), rows.groupby(keys, sort=False).ngroup().to_numpy()
            found = np.array(list(links_of(group, rows["hashes"].tolist(), percent, shingles)), np.int64).reshape(-1, 2)
            return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

        for batch in batches:
            if not len(batch):
                continue
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
            begin = len(batch) - int(last.sum())              # the last meeting may go on in the next batch
            if held and (begin or (held[-1][keys].iloc[-1] != batch[keys].iloc[-1]).any()):
                yield links(pd.concat([*held, batch[:begin]]))
                held = []
            elif begin:
                yield links(batch[:begin])
            held.append(batch[begin:])
        if held:
            yield links(pd.concat(held))

    keys = ["component", "i", "j"]
    rows = meetings.join(sets.select("doc_id", F.col(sets.columns[-1]).alias("hashes")), "doc_id").repartition(*keys).sortWithinPartitions(*keys)
    return rows.select(*keys, "doc_id", "hashes").mapInPandas(compare, "a long, b long")


def links_in_portions(sets: DataFrame, meetings: DataFrame) -> DataFrame:
    """``similar_documents`` of so many block pairs at a time that the copies of sets on disk don't outgrow the sets."""
    portions = math.ceil(meetings.count() / max(1, SETS_AT_ONCE * sets.count())) or 1
    portion = F.pmod(F.xxhash64("component", "i", "j"), F.lit(portions))
    return reduce(DataFrame.unionByName, [
        written(similar_documents(sets, meetings.where(portion == i)), "document-links") for i in range(portions)])


def similarity_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row; the component is the smallest doc_id that links reach.

    Null texts and texts without words have no shingles and are their own component.  Rows that share an id are one node
    of the graph.
    """
    with ExitStack() as later:
        with temporary(sketches(docs), "sketches") as sketched:
            sizes = written(sketched.select("doc_id", "n", "digest"), "set-sizes")
            equal = written(sizes.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "equal-sets")
            samples = later.enter_context(temporary(
                sketched.drop("digest").join(equal.select("doc_id").distinct(), "doc_id", "left_semi"), "samples"))
        candidates = written(promising(samples), "promising")
    with ExitStack() as later:
        with temporary(shingle_sets(docs.join(candidates, "doc_id", "left_semi")), "candidate-sets") as found:
            sets = later.enter_context(temporary(with_partners(found), "sets"))
        meetings = later.enter_context(temporary(block_pairs(sets, candidate_groups(sets)), "set-meetings"))
        components = connected_components(links_in_portions(sets, meetings)).toDF("doc_id", "component")
    found = equal.join(components, "doc_id", "left").select("digest", F.coalesce("component", "doc_id").alias("component"))
    return sizes.join(found, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every component: the one with the smallest doc_id.

    Rows are judged by their own text: those that share an id but not the text are different documents, and rows without an
    id are compared like any other.  Of rows equal in id and text one stays.
    """
    key = row_key("doc_id", "text")
    rows = docs.groupBy(key.alias("key")).agg(F.min("doc_id").alias("id"), F.count("*").alias("rows"))
    groups = similarity_components(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key", "rows")).alias("first")
    stay = written(rows.join(groups, "key").groupBy("component_id").agg(first).select("first.key", "first.rows"), "one-of-each")
    single, repeated = (docs.join(some, key == some["key"], "left_semi") for some in (stay.where("rows = 1"), stay.where("rows > 1")))
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"])).select(docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return similarity_components(table(spark, data_dir, "documents"))
