"""Chat formatting: conversations as token ids with a loss mask, assembled from separately encoded segments.

Each turn becomes  TURN role TEXT text END,  where the three markers are reserved ids above the vocabulary.  No text
can produce them, since roles and texts are encoded on their own.  Control strings inside a text are escaped as
well, reversibly, so that the rendered text is safe to parse too.

A conversation is a run of rows, one per turn, so its length has no bound: its ids are the rows' ids in order of turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradehub.llm import tokenizer as tok

MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# Strings that chat templates give a meaning to.
CONTROL_STRINGS = (*MARKERS, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>", "<|im_start|>", "<|im_end|>")
_PLAIN = re.compile("|".join(rf"({re.escape(s[0])})(\\*)({re.escape(s[1:])})" for s in CONTROL_STRINGS))
TURN_SCHEMA = ("conv_id long, turn long, role string, text string, input_ids array<int>, loss_mask array<boolean>, "
               "formatted string")
REPORT_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string; escaped ones get one more."""
    return _PLAIN.sub(lambda m: "".join(m.group(i) + "\\" * (k == 0) for k, i in enumerate(_parts(m))), text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    def less(m: re.Match) -> str:
        first, slashes, rest = (m.group(i) for i in _parts(m))
        return first + slashes[1:] + rest
    return _PLAIN.sub(less, text)


def _parts(m: re.Match) -> tuple[int, int, int]:
    return m.lastindex - 2, m.lastindex - 1, m.lastindex


def format_turns(turns: DataFrame, tokenizer_path: str, loss_role: str = "assistant") -> DataFrame:
    """Token ids, loss mask and rendered text of every turn.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as empty, other columns are left out.  The
    mask covers the texts of ``loss_role`` alone, without markers.
    """
    shared = tok.share(turns.sparkSession, tokenizer_path)

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tok.load(shared.value)
        encoder.encode_special_tokens = True
        first = encoder.get_vocab_size()
        turn, text, end = np.array([[first], [first + 1], [first + 2]], dtype=np.int32)
        for batch in batches:
            texts = [escape(t) for t in batch["text"]]
            roles = [escape(r) for r in batch["role"]]
            encoded = encoder.encode_batch([*roles, *texts], add_special_tokens=False)
            ids = [np.array(e.ids, dtype=np.int32) for e in encoded]
            parts = [p for r, t in zip(ids[:len(roles)], ids[len(roles):], strict=True) for p in (turn, r, text, t, end)]
            ends = np.cumsum([len(p) for p in parts])
            change = np.zeros(ends[-1] + 1, dtype=np.int8)
            learned = np.flatnonzero(batch["role"].to_numpy() == loss_role) * 5 + 3
            np.add.at(change, ends[learned - 1], 1)
            np.add.at(change, ends[learned], -1)
            mask = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
            cuts = ends[4::5][:-1]
            yield batch.assign(input_ids=np.split(np.concatenate(parts), cuts), loss_mask=np.split(mask, cuts),
                               formatted=[f"{MARKERS[0]}{r}{MARKERS[1]}{t}{MARKERS[2]}"
                                          for r, t in zip(roles, texts, strict=True)])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(assemble, TURN_SCHEMA)


def read_turn(ids: np.ndarray, mask: np.ndarray, encoder) -> tuple[str, str, str]:
    """Role, text and the text under the loss mask, read back from token ids."""
    text_at = int(np.flatnonzero(ids == encoder.get_vocab_size() + 1)[0])
    read = lambda part: unescape(encoder.decode(part.tolist(), skip_special_tokens=False))
    return read(ids[1:text_at]), read(ids[text_at + 1:-1]), read(ids[mask])


def conversation_report(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """What each formatted conversation says, read back from its ids: digests of all turns and of the learned text.

    Rows of a conversation are read one after another in order of turn (then role and text), never held together.
    """
    formatted = format_turns(turns, tokenizer_path)
    shared = tok.share(turns.sparkSession, tokenizer_path)

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tok.load(shared.value)
        current, done = None, []

        def result() -> tuple:
            key, n, all_turns, chars, learned, formatted_chars = current
            return key, n, all_turns.hexdigest(), chars, learned.hexdigest(), formatted_chars

        for batch in batches:
            for key, ids, mask, chars in zip(batch["conv_id"], batch["input_ids"], batch["loss_mask"],
                                             batch["formatted_chars"], strict=True):
                key = None if pd.isna(key) else int(key)
                if current is None or current[0] != key:
                    done += [result()] if current else []
                    current = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned = read_turn(np.asarray(ids), np.asarray(mask, dtype=bool), encoder)
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += chars
            yield _report(done)
            done = []
        if current:
            yield _report([result()])

    # The text columns put equal turn numbers in a fixed order; they aren't read back.
    ordered = (formatted.withColumn("formatted_chars", F.length("formatted").cast("long")).drop("formatted")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "input_ids", "loss_mask", "formatted_chars"))
    return ordered.mapInPandas(read_back, REPORT_SCHEMA)


def _report(rows: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
