"""Quality classifier: ordinal regression on graded ratings.

Hashed features of a text share one weight each; ordered thresholds cut the resulting score into grades (a
cumulative-link model).  So one score gives the expected grade and, for selection, the probability of a grade of at least k.

Grades come from ratings: 0 toxic, 1 poor, 2 good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.llm.shingles import mix, word_bounds, word_hashes
from tradehub.sources.tables import table

FEATURE_BITS = 18
FIT_ROWS = 12_000         # rated documents that the model is fitted on, at most
GRADES = 3
SELECT_GRADE, SELECT_CHANCE = 2, 0.5
_KIND = np.full(256, 3, dtype=np.uint8)      # of a byte: letter 0, capital 1, digit 2, mark 3
_KIND[128:], _KIND[97:123], _KIND[65:91], _KIND[48:58] = 0, 0, 1, 2


def features(text: str | None) -> np.ndarray:
    """Distinct hashed features: words, how words end and begin, and how repetitive and long-worded the text is."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    words = word_hashes(text)
    if not len(words):
        return np.zeros(1, dtype=np.int64)
    distinct = np.unique(words)
    starts, ends = word_bounds(data)
    # Marks and capitals: the class of a word's first, second and last bytes, as shares of the text in tenths.
    shapes = _KIND[data[starts]] * 16 + _KIND[data[np.minimum(starts + 1, ends - 1)]] * 4 + _KIND[data[ends - 1]]
    share = np.round(np.bincount(shapes, minlength=64) * 10 / len(words)).astype(np.uint64)
    whole = np.array([round(20 * len(distinct) / len(words)), min(30, len(data) // len(words)), min(10, len(words)).bit_length()])
    named = np.concatenate([np.arange(64, dtype=np.uint64) * np.uint64(16) + share,
                            np.uint64(4096) + np.arange(3, dtype=np.uint64) * np.uint64(64) + whole.astype(np.uint64)])
    hashed = np.concatenate([distinct, mix(named + np.uint64(1))])
    return np.unique(hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass
class OrdinalModel:
    """P(grade >= k) = sigmoid(sum of the features' weights - thresholds[k - 1]), thresholds in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... of a text with these features."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[found].sum(), -30, 30)))


def fit(rows: list[np.ndarray], grades: np.ndarray, rounds: int = 150, rate: float = 0.2, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood with weight decay, by Adam over all rows.  Without rows every grade is equally likely."""
    weights, base, gaps = np.zeros(1 << FEATURE_BITS), 0.0, np.zeros(GRADES - 2)
    spread = lambda: base + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
    if not rows:
        return OrdinalModel(weights, np.log(np.arange(1, GRADES) / np.arange(GRADES - 1, 0, -1)))
    starts = np.concatenate(([0], np.cumsum([len(r) for r in rows])[:-1]))
    flat = np.concatenate(rows)
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    above = grades[:, None] > np.arange(GRADES - 1)[None, :]
    params = [weights, np.zeros(1), gaps]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, rounds + 1):
        score = np.add.reduceat(params[0][flat], starts)
        base, gaps = params[1][0], params[2]
        error = 1 / (1 + np.exp(np.clip(spread()[None, :] - score[:, None], -30, 30))) - above
        by_threshold = -error.mean(axis=0)
        gradients = [np.bincount(flat, error.sum(axis=1)[row_of], 1 << FEATURE_BITS) / len(rows) + decay * params[0],
                     np.array([by_threshold.sum()]), np.exp(gaps) * np.cumsum(by_threshold[::-1])[::-1][1:]]
        for p, g, (m, v) in zip(params, gradients, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    base, gaps = params[1][0], params[2]
    return OrdinalModel(params[0].astype(np.float32), spread())


def rated_features(docs: DataFrame, ratings: DataFrame, limit: int = FIT_ROWS) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and grades of a fixed sample of at most ``limit`` rated documents, spread over all ids."""
    sample = (ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).astype(np.int32).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             ["doc_id", "grade", "found"])

    rows = (docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "grade", "text")
            .mapInArrow(extract, "doc_id long, grade int, found binary").orderBy("doc_id", "found").collect())
    return [np.frombuffer(r["found"], np.int32).astype(np.int64) for r in rows], np.array([r["grade"] for r in rows], dtype=int)


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with expected_grade, p_good (the chance of SELECT_GRADE or more) and accepted.

    A null text is graded as an empty one.  Columns of these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["expected_grade", "p_good"]

    @F.pandas_udf("expected_grade double, p_good double")
    def grade(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            tails = np.array([shared.value.tails(features(t)) for t in batch]).reshape(-1, GRADES - 1)
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "p_good": tails[:, SELECT_GRADE - 1]})

    graded = docs.drop(*added, "accepted").withColumn("_grade", grade("text"))
    return graded.select("*", "_grade.*").drop("_grade").withColumn("accepted", F.col("p_good") >= SELECT_CHANCE)


def ratings(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from quality and toxicity marks."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).cast("int").alias("grade"))


def fitted_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grades of all ``docs`` by a model fitted on those of them that have labels."""
    return grade_documents(docs, fit(*rated_features(docs, ratings(labels))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, its chance to be good, and whether it is accepted."""
    graded = fitted_grades(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return graded.select("doc_id", "expected_grade", "p_good", "accepted")
