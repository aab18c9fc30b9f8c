"""Small tables for the tests of text operators, all made up here."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id: int = 0, extra: bool = False):
    """A documents table with one row per text, in order."""
    rows = [(first_id + i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    if extra:   # names that an operator could use for its own columns
        df = df.selectExpr("*", "1 as digest", "2 as component", "3 as n", "4 as rank", "5 as blob", "6 as score")
    return df


def words(n: int, seed: int, kinds: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]
