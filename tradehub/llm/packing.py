"""Packing of documents into token sequences of fixed length, with as few sequences as possible.

The lengths' histogram has at most one entry per length, whatever the number of documents.  Over it, patterns of
lengths that fill a sequence to the last token are taken first, in whole multiples, and best fit packs the rest.  Where that
needs more sequences than the tokens alone would, the configuration linear program is solved: multiplicative weights price
the lengths that lag behind, knapsack dynamic programming finds the best pattern at those prices, and the average of all
patterns, rounded down, is used; best fit packs what rounding leaves.  The plan with the fewest sequences counts.
Spark then ranks the pieces of each length and gives them their places in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradehub.llm import tokenizer as tok
from tradehub.llm.tables import written
from tradehub.sources.tables import table

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
PRICED_LENGTHS = 192      # lengths that one pricing considers, those furthest behind first
PRICINGS, PRICE_RATE = 300, 0.1
DOCS_AT_ONCE = 256        # documents whose new words are encoded together
ROWS_PER_BUCKET = 200_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every document: its ids and an end id, cut only where they exceed ``capacity``.

    The tokenizer drops white space, so a text's ids are those of its space-separated parts in turn; each distinct part
    is encoded once per worker.  A null text counts as empty and gives a piece with the end id alone.
    """
    shared = tok.share(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tok.word_encoder(shared.value)
        for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, max(len(b), 1), DOCS_AT_ONCE)):
            rows, texts = [], [(text.as_py() or "").replace("\n", " ").split(" ") for text in batch.column(1)]
            encoder.learn({word for words in texts for word in words})
            for doc_id, words in zip(batch.column(0).to_pylist(), texts, strict=True):
                ids = b"".join(map(encoder.ids.__getitem__, words)) + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, PIECE_SCHEMA)


def best_pattern(lengths: np.ndarray, prices: np.ndarray, counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The most valuable set of lengths that fits, each used at most as often as it occurs: a bounded knapsack."""
    value, steps = np.zeros(capacity + 1), []
    for length, price, count in zip(lengths.tolist(), prices.tolist(), counts.tolist(), strict=True):
        left, size = min(count, capacity // length), 1
        while left > 0:
            size = min(size, left)
            weight = size * length
            taken = value[:-weight] + size * price
            better = taken > value[weight:]
            np.maximum(taken, value[weight:], out=value[weight:])
            steps.append((length, size, weight, better))
            left -= size
            size *= 2
    at, pattern = capacity, defaultdict(int)
    for length, size, weight, better in reversed(steps):
        if at >= weight and better[at - weight]:
            pattern[length] += size
            at -= weight
    return dict(pattern)


@dataclass
class Group:
    """``times`` sequences with the same pieces, given by their lengths in order."""

    pieces: list[int]
    times: int


def fill_by_patterns(counts: np.ndarray, capacity: int) -> tuple[list[Group], np.ndarray]:
    """Whole multiples of patterns without a free token, and the counts they leave.

    counts[l] is the number of pieces of length l.  Only patterns that fill a sequence to the last token are taken.
    """
    left, groups = counts.copy(), []
    total = np.maximum(counts, 1)
    misses = 0
    while misses < 3 and (at := np.flatnonzero(left)).size > 1:
        share = left[at] / total[at]                     # of each length, what is not yet covered
        weights = np.exp(2 * (share - share.mean()))
        behind = at[np.argsort(-weights * at, kind="stable")]
        spread = behind[:: max(1, len(behind) // (PRICED_LENGTHS // 2))][: PRICED_LENGTHS // 2]
        chosen = np.unique(np.concatenate([behind[: PRICED_LENGTHS // 2], spread]))
        prices = chosen * (1 + 1e-3 * np.exp(2 * (left[chosen] / total[chosen] - share.mean())))
        pattern = best_pattern(chosen, prices, left[chosen], capacity)
        if sum(length * n for length, n in pattern.items()) < capacity:
            misses += 1
            if misses == 1:
                total = np.maximum(left, 1)
            continue
        times = min(int(left[length]) // n for length, n in pattern.items())
        groups.append(Group([length for length, n in sorted(pattern.items(), reverse=True) for _ in range(n)], times))
        for length, n in pattern.items():
            left[length] -= n * times
    return groups, left


def fill_by_best_fit(counts: np.ndarray, capacity: int) -> list[Group]:
    """Best fit, longest pieces first, for whole groups of equal sequences at a time."""
    open_groups: dict[int, list[Group]] = defaultdict(list)    # by free tokens
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        free = length
        while left:
            while free < capacity and not open_groups.get(free):
                free += 1
            if free >= capacity:
                each = capacity // length
                group, room = Group([], -(-left // each)), capacity
            else:
                group, room = open_groups[free].pop(), free
                each = room // length
            full = min(group.times, left // each)
            if full:
                open_groups[room - each * length].append(Group(group.pieces + [length] * each, full))
            left -= full * each
            rest = group.times - full
            if rest and left:                                   # fewer pieces than fill another sequence
                open_groups[room - left * length].append(Group(group.pieces + [length] * left, 1))
                left, rest = 0, rest - 1
            if rest:
                open_groups[room].append(Group(group.pieces, rest))
    return [group for groups in open_groups.values() for group in groups if group.pieces]


def fill_by_linear_program(counts: np.ndarray, capacity: int) -> tuple[list[Group], np.ndarray]:
    """The patterns of a fractional solution of the configuration linear program, rounded down, and the counts they leave."""
    at = np.flatnonzero(counts)
    weights, covered, used = np.ones(len(at)), np.zeros(len(at)), defaultdict(float)
    for _ in range(PRICINGS):
        pattern = best_pattern(at, weights / counts[at], counts[at], capacity)
        units = np.array([pattern.get(length, 0) for length in at.tolist()])
        times = (counts[at][units > 0] / units[units > 0]).min()
        share = units * times / counts[at]
        weights *= np.exp(-PRICE_RATE * share)
        weights /= weights.sum()
        covered += share
        used[tuple(sorted(pattern.items(), reverse=True))] += times
    left, groups = counts.copy(), []
    for pattern, times in sorted(used.items(), key=lambda item: -item[1]):
        whole = min(int(times / max(covered.min(), 1)), *(int(left[length]) // n for length, n in pattern))
        if whole:
            groups.append(Group([length for length, n in pattern for _ in range(n)], whole))
            for length, n in pattern:
                left[length] -= n * whole
    return groups, left


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Group]:
    """The plan with the fewest sequences: by full patterns, by best fit alone, or by the linear program if those leave a gap."""
    def sequences(plan: list[Group]) -> int:
        return sum(group.times for group in plan)

    groups, left = fill_by_patterns(counts, capacity)
    best = min(groups + fill_by_best_fit(left, capacity), fill_by_best_fit(counts, capacity), key=sequences)
    if sequences(best) * capacity - int(counts @ np.arange(len(counts))) >= capacity:
        groups, left = fill_by_linear_program(counts, capacity)
        best = min(best, groups + fill_by_best_fit(left, capacity), key=sequences)
    return best


def places(groups: list[Group]) -> dict[int, np.ndarray]:
    """By length: rows of (first rank, sequence of that rank, offset); following ranks take following sequences."""
    ranks, sequence, out = defaultdict(int), 0, defaultdict(list)
    for group in groups:
        offset = 0
        for length in group.pieces:
            out[length].append((ranks[length], sequence, offset))
            ranks[length] += group.times
            offset += length
        sequence += group.times
    return {length: np.array(rows, dtype=np.int64) for length, rows in out.items()}


def ranked(pieces: DataFrame, buckets: int) -> DataFrame:
    """Number the pieces of each length from 0, without bringing a common length into one task."""
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n")).withColumn(
        "first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    return (dealt.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "bucket"])
            .withColumn("rank", F.col("rank") + F.col("first")).drop("bucket", "first"))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with their sequence and offset.  Repeated rows are packed like any other."""
    pieces = written(token_pieces(docs, tokenizer_path, capacity), "token-pieces")
    histogram = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()     # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in histogram:
        counts[row["length"]] = row["n"]
    plan = docs.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, capacity)))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(rows):
                    slots = plan.value[int(lengths[rows[0]])]
                    at = np.searchsorted(slots[:, 0], ranks[rows], side="right") - 1
                    sequence[rows] = slots[at, 1] + ranks[rows] - slots[at, 0]
                    offset[rows] = slots[at, 2]
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    buckets = 16 + int(counts.max()) // ROWS_PER_BUCKET
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "rank"]
    return ranked(pieces, buckets).select(columns).mapInPandas(assign, f"{PIECE_SCHEMA}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences."""
    return pack(table(spark, data_dir, "documents"), tok.tokenizer_file(TOKENIZER))
