"""Row validation: every failing rule is reported, rows are always kept.

Rules are grouped in tiers; a later tier is evaluated only when every rule of
the earlier tiers passes.  The result is an ordered list of failed rule names
plus a message built from each failing rule's text followed by ``" | "``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PRE_VALIDATION_ERROR = "PRE_VALIDATION_ERROR"
MISMATCH_ERROR = "PRE_VALIDATION_MISMATCH_ERROR"
MESSAGE_SEPARATOR = " | "


@dataclass(frozen=True)
class Rule:
    name: str
    fails: Column
    message: str = ""


def failed_rules(tiers: Sequence[Sequence[Rule]]) -> Column:
    """array<string> of failing rule names, in order, honouring tier gating."""
    result = F.array().cast("array<string>")
    gate = F.lit(True)
    for tier in tiers:
        names = F.array_compact(F.array(*[F.when(F.coalesce(r.fails, F.lit(False)), F.lit(r.name)) for r in tier]))
        names = F.when(gate, names).otherwise(F.array().cast("array<string>"))
        result = F.concat(result, names)
        gate = gate & (F.array_size(names) == 0)
    return result


def messages(tiers: Sequence[Sequence[Rule]]) -> Column:
    """Each failing rule's message followed by the separator, in rule order; NULL if none."""
    parts = []
    gate = F.lit(True)
    for tier in tiers:
        tier_fail = F.lit(False)
        for r in tier:
            f = F.coalesce(r.fails, F.lit(False))
            parts.append(F.when(gate & f, F.lit(r.message + MESSAGE_SEPARATOR)))
            tier_fail = tier_fail | f
        gate = gate & ~tier_fail
    text = F.concat_ws("", *parts)
    return F.when(text == "", F.lit(None)).otherwise(text)


def error_code(fails: Column, code: str = PRE_VALIDATION_ERROR) -> Column:
    return F.when(F.array_size(fails) > 0, F.lit(code))
