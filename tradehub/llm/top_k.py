"""Exact top-k search by inner product, with a bit-sliced index.

Vectors are quantised to whole numbers.  The index holds them in blocks, bit by bit: one bitmap over a block's rows for
each bit of each attribute.  A query's scores are the weighted sum of the attributes, which is worked out on the bitmaps
for all rows of a block at once, and comes out bit by bit as well.  The best rows are then found from the highest bit of
the sum downward.  The lowest bits of the attributes are left out of the sum; all rows that they could still lift among
the best are compared by their exact scores.

Every block meets all queries, as the search is exact.  A task holds one block and reads the queries one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradehub.llm.tables import written
from tradehub.sources.tables import table

SCALE = 64
BLOCK_ROWS = 1 << 16
LOW_BITS = 1                   # bits of each attribute that only the exact scores take into account
TASKS_PER_CORE = 2
INDEX_SCHEMA = "block int, ids binary, attributes int, lowest binary, slices binary, vectors binary"


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) in whole numbers.  Rows without id or vector, or with a null or infinite component, are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def as_matrix(vectors: pa.Array | pd.Series, width: int | None = None) -> np.ndarray:
    """Vectors as rows; short ones are filled up with zeros."""
    width = max([1, *map(len, vectors)]) if width is None else width
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector[:width]
    return rows


def bit_slices(rows: np.ndarray) -> np.ndarray:
    """Bitmaps over the rows, by attribute and bit; rows are not negative."""
    bits = max(int(rows.max(initial=0)).bit_length(), 1)
    padded = np.zeros((rows.shape[1], -(-len(rows) // 64) * 64), np.int64)
    padded[:, :len(rows)] = rows.T
    return np.stack([np.packbits(padded >> bit & 1, axis=1, bitorder="little").view(np.uint64) for bit in range(bits)], axis=1)


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The index of (vec_id, vector) rows, one row for each block."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        matrix = as_matrix(rows["vector"])
        lowest = matrix.min(axis=0, initial=0)
        small = np.int16 if np.abs(matrix).max(initial=0) < 1 << 15 else np.int64
        return pd.DataFrame({"block": rows["block"].iloc[:1], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                             "attributes": [matrix.shape[1]], "lowest": [lowest.tobytes()],
                             "slices": [bit_slices(matrix - lowest).tobytes()], "vectors": [matrix.astype(small).tobytes()]})

    blocks = -(-vectors.count() // block_rows) or 1
    return vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).groupBy("block").applyInPandas(build, INDEX_SCHEMA)


def add_up(addends: list[np.ndarray]) -> list[np.ndarray]:
    """The sum of bitmaps as bitmaps, lowest bit first.  ``addends[i]`` are those that count 2**i, one in each row."""
    total, carried = [], []
    while len(total) < len(addends) or carried:
        rows = np.concatenate(addends[len(total):len(total) + 1] + carried)
        carried = []
        while len(rows) > 1:
            third = len(rows) // 3
            if third:                                          # three bits of one place make one there and a carry
                a, b, c = rows[:third], rows[third:2 * third], rows[2 * third:3 * third]
                either = a ^ b
                carried.append(a & b | either & c)
                rows = np.concatenate([either ^ c, rows[3 * third:]])
            else:
                carried.append(rows[:1] & rows[1:])
                rows = rows[:1] ^ rows[1:]
        total.append(np.bitwise_xor.reduce(rows, axis=0))
    return total


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, ids: bytes, attributes: int, lowest: bytes, slices: bytes, vectors: bytes, low_bits: int = LOW_BITS):
        self.ids, self.lowest = np.frombuffer(ids, np.int64), np.frombuffer(lowest, np.int64)
        size = len(self.ids)
        self.vectors = np.frombuffer(vectors, np.int16 if len(vectors) == 2 * size * attributes else np.int64).reshape(size, attributes)
        self.rows = np.packbits(np.arange(-(-size // 64) * 64) < size, bitorder="little").view(np.uint64)
        planes = np.frombuffer(slices, np.uint64).reshape(attributes, -1, len(self.rows))
        self.low = min(low_bits, planes.shape[1] - 1)
        planes = planes[:, self.low:]
        self.planes = np.stack([planes, ~planes])              # the second half for negative weights

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """The scores of all rows, less a constant and without the lowest bits."""
        weights, negative, bits = np.abs(query), (query < 0).astype(np.int64), self.planes.shape[2]
        addends = []
        for place in range(int(weights.max(initial=0)).bit_length() + bits - 1):
            used = [(attribute, place - bit) for bit in range(bits) if place >= bit for attribute in np.flatnonzero(weights >> place - bit & 1)]
            attribute, shift = np.array(used, np.int64).reshape(-1, 2).T
            addends.append(self.planes[negative[attribute], attribute, place - shift])
        return add_up(addends)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows that have another id; of equal scores, the smaller ids."""
        rows = self.rows.copy()
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1]).tolist()):
            rows[own >> 6] &= ~np.uint64(1 << (own & 63))
        sums, need, least, among = self.sums(query), k, 0, rows
        for place in reversed(range(len(sums))):
            high = among & sums[place]
            found = int(np.bitwise_count(high).sum())
            if found >= need:
                among, least = high, least | 1 << place
            else:
                among, need = among & ~sums[place], need - found
        # The k-th best sum is ``least``.  A row further below it than the lowest bits can make up for isn't among the best.
        least = max(0, least - (int(np.abs(query).sum()) * ((1 << self.low) - 1) >> self.low) - 1) if self.low else least
        above, equal = np.zeros_like(rows), rows
        for place in reversed(range(len(sums))):
            if least >> place & 1:
                equal = equal & sums[place]
            else:
                above, equal = above | equal & sums[place], equal & ~sums[place]
        near = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        scores = self.vectors[near].astype(np.int64) @ query
        order = np.lexsort([self.ids[near], -scores])[:k]
        return self.ids[near][order], scores[order]


def search(index: DataFrame, queries: DataFrame, k: int, low_bits: int = LOW_BITS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of the index with the highest inner product for each (vec_id, vector) query.

    Rows with the query's own id don't count.  Of queries with the same id one is answered.  Of equal scores the smaller id
    comes first.  Scores must fit 64 bits.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["query_id"] is None:
                    block = Block(*(row[c] for c in ("ids", "attributes", "lowest", "slices", "vectors")), low_bits)
                elif block is not None:
                    ids, scores = block.best(row["query_id"], as_matrix([row["vector"]], block.vectors.shape[1])[0], k)
                    found.append((np.full(len(ids), row["query_id"]), ids, scores))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    blocks = index.count()
    shares = -(-TASKS_PER_CORE * index.sparkSession.sparkContext.defaultParallelism // max(blocks, 1))
    asked = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector")).select(
        "query_id", "vector", F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int").alias("share"),
        F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0)))).alias("block"))
    held = index.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    rows = held.unionByName(asked, allowMissingColumns=True).repartition(blocks * shares or 1, "block", "share")
    found = rows.sortWithinPartitions("block", "share", F.asc_nulls_first("query_id")).mapInArrow(find, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The k nearest other embeddings of each one whose id is divisible by ``every``."""
    vectors = written(quantised(table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "quantised-vectors")
    index = written(build_index(vectors), "bit-sliced-index")
    return search(index, vectors.where(F.col("vec_id") % every == 0), k)
