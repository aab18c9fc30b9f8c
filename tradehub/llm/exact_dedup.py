"""Exact duplicates of whole texts, found with an index of cuckoo filters that supports insertion and deletion.

Texts are equal when they are the same after each run of ASCII white space became one space; a null text counts
as empty.  The index holds one entry per live digest, spread over shards by the digest.  Every shard has a cuckoo
filter in front of its stored keys: a digest the filter doesn't know is new, and a hit is compared with the full
stored digest.  A filter that overflows is rebuilt at twice the size from the stored keys.

Rows with the same digest are combined into at most SALTS arrivals before they are sent to a shard, so a text
that makes up a third of the table costs its shard a few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.llm.tables import written
from tradehub.sources.tables import table

SALTS = 16
MIN_SHARDS = 256
DIGESTS_PER_SHARD = 100_000
INDEX_SCHEMA = "shard int, digest binary, keep_id long, copies long, filter binary"
_BLANKS = b" \t\n\x0b\x0c\r"


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each digest has two possible buckets."""

    SLOTS = 4
    MAX_KICKS = 200

    def __init__(self, buckets: int = 64, state: bytes | None = None):
        self.table = (np.zeros((buckets, self.SLOTS), dtype=np.uint16) if state is None
                      else np.frombuffer(state, dtype=np.uint16).reshape(-1, self.SLOTS).copy())
        self.mask = len(self.table) - 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return mark in self.table[first] or mark in self.table[second]

    def add(self, digest: bytes) -> bool:
        """False when no place could be made; the filter must then be rebuilt, as it lost a fingerprint."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for kick in range(self.MAX_KICKS):
            slot = kick % self.SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def remove(self, digest: bytes) -> None:
        """Take out one fingerprint of a digest that is known to be in the filter."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            found = np.flatnonzero(self.table[bucket] == mark)
            if len(found):
                self.table[bucket, found[0]] = 0
                return

    @classmethod
    def of(cls, digests: list[bytes], buckets: int) -> CuckooFilter:
        """A filter holding ``digests``, as large as it takes."""
        while True:
            built = cls(buckets)
            if all(map(built.add, digests)):
                return built
            buckets *= 2


def normalized(text: str | None) -> bytes:
    """UTF-8 text with every run of ASCII white space replaced by one space."""
    data = (text or "").encode()
    if not data:
        return data
    inner = b" ".join(data.split())
    if not inner:
        return b" "
    return b" " * (data[0] in _BLANKS) + inner + b" " * (data[-1] in _BLANKS)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest) of every row: the SHA-256 of its normalized text."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(normalized(x.as_py())).digest() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(digest, "doc_id long, digest binary")


def shard_count(digests: int) -> int:
    """Shards for so many rows.  An index keeps the number it was made with."""
    return max(MIN_SHARDS, -(-digests // DIGESTS_PER_SHARD))


def _apply(stored: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """Insert and delete the digests of one shard; returns its new entries and filter."""
    shard = int((changes if len(changes) else stored)["shard"].iloc[0])
    is_filter = stored["digest"].isna()
    entries = stored[~is_filter]
    live = {d: [k, c] for d, k, c in zip(entries["digest"], entries["keep_id"], entries["copies"], strict=True)}
    states = stored.loc[is_filter, "filter"]
    seen = CuckooFilter(state=states.iloc[0]) if len(states) else CuckooFilter()
    for digest, keep_id, copies in zip(changes["digest"], changes["keep_id"], changes["copies"], strict=True):
        entry = live.get(digest) if digest in seen else None
        if copies < 0:
            if entry is not None:
                seen.remove(digest)
                del live[digest]
        elif entry is not None:
            entry[0] = keep_id if pd.isna(entry[0]) or keep_id < entry[0] else entry[0]
            entry[1] += copies
        else:
            live[digest] = [keep_id, copies]
            if not seen.add(digest):
                seen = CuckooFilter.of(list(live), 2 * len(seen.table))
    out = pd.DataFrame({"shard": shard, "digest": list(live) + [None],
                        "keep_id": pd.array([k for k, _ in live.values()] + [None], dtype="Int64"),
                        "copies": pd.array([c for _, c in live.values()] + [None], dtype="Int64"),
                        "filter": [None] * len(live) + [seen.table.tobytes()]})
    return out


def update_index(index: DataFrame | None, arrivals: DataFrame, departures: DataFrame | None = None,
                 shards: int = MIN_SHARDS) -> DataFrame:
    """The index after new texts came in and others left.

    ``arrivals`` has (doc_id, digest) rows; ``departures`` has a digest per text to forget, whatever its copies.
    Departures are applied first.  ``index`` is an earlier result with the same number of shards, or None.
    An empty input gives an empty index.
    """
    spark = arrivals.sparkSession
    changes = (arrivals.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
               .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies")).drop("salt"))
    if departures is not None:
        gone = departures.select("digest").distinct()
        changes = changes.unionByName(gone.select("digest", F.lit(None).cast("long").alias("keep_id"),
                                                  F.lit(-1).cast("long").alias("copies")))
    changes = changes.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))
    if index is None:
        index = spark.createDataFrame([], INDEX_SCHEMA)
    ordered = lambda stored, new: _apply(stored, new.sort_values("copies", key=lambda c: c > 0, kind="stable"))
    return index.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(ordered, INDEX_SCHEMA)


def deduplicate(docs: DataFrame) -> DataFrame:
    """One row per document: the row that stays for its text, and the number of equal texts.

    Repeated rows and null ids count as copies like any other; a group with only null ids has a null keep_id.
    """
    digests = written(text_digests(docs), "digests")
    index = update_index(None, digests, shards=shard_count(digests.count()))
    live = written(index.where("digest is not null").select("digest", "keep_id", "copies"), "live-digests")
    return digests.join(live, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside, and which copy stays."""
    return deduplicate(table(spark, data_dir, "documents"))
