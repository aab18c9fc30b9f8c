"""Tokenizer files for Spark tasks: read once by the driver program, sent to the executors by broadcast."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share(spark: SparkSession, path: str) -> Broadcast:
    """The text of one tokenizer file (a vocabulary of fixed size) for all executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=4)
def load(definition: str) -> Tokenizer:
    """The tokenizer, built once per worker process; control strings in a text stay ordinary text if asked for."""
    return Tokenizer.from_str(definition)


class WordEncoder:
    """Ids of space-separated parts of a text, each distinct part encoded once per worker process.

    For tokenizers that drop white space and mark the end of each word with ``</w>``: a text's ids are then those of its
    parts in turn.  A part made of letters and closing marks is encoded as these two, since the tokenizer splits them there
    anyway, and new words of letters alone are encoded together in one run, cut where words end.  What counts are the letters
    after normalising: some become a letter and a combining mark, and those may join what follows.
    """

    KEPT = 1_200_000      # parts to remember before starting anew
    MARKS = ".,;:!?*$%&#"

    def __init__(self, definition: str):
        self.encoder = load(definition)
        self.ids: dict[str, bytes] = {}
        ends = [i for token, i in self.encoder.get_vocab().items() if token.endswith("</w>")]
        self.is_end = np.zeros(self.encoder.get_vocab_size(), dtype=bool)
        self.is_end[ends] = True

    def learn(self, parts: Iterable[str]) -> None:
        """Make ``ids`` hold every one of ``parts``, as little-endian 32-bit numbers."""
        unseen = set(parts).difference(self.ids)
        if len(self.ids) + len(unseen) > self.KEPT:
            self.ids, unseen = {}, set(parts)
        split = {part: (word.lower() if word.isascii() else word, part[len(word):])
                 for part in unseen if (word := part.rstrip(self.MARKS)).isalpha() and (word.isascii() or self._normal(word).isalpha())}
        words = list({word for word, _ in split.values()}.difference(self.ids))
        if words:
            ids = np.array(self.encoder.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = np.flatnonzero(self.is_end[ids]) + 1
            if len(cuts) == len(words):
                data, cuts = ids.tobytes(), (4 * cuts).tolist()
                self.ids.update(zip(words, (data[a:b] for a, b in zip([0, *cuts], cuts, strict=False)), strict=True))
            else:
                self._each(words)
        self._each({marks for _, marks in split.values()}.union(unseen.difference(split)).difference(self.ids))
        self.ids.update((part, self.ids[word] + self.ids[marks]) for part, (word, marks) in split.items())

    def _normal(self, word: str) -> str:
        return self.encoder.normalizer.normalize_str(word) if self.encoder.normalizer else word

    def _each(self, parts: Iterable[str]) -> None:
        parts = list(parts)
        for part, encoded in zip(parts, self.encoder.encode_batch_fast(parts, add_special_tokens=False), strict=True):
            self.ids[part] = np.array(encoded.ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker process's encoder, with what it has learned in earlier tasks."""
    return WordEncoder(definition)
