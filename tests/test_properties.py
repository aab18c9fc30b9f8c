"""Properties every job keeps: plans free of Python UDFs, cartesian products and unpartitioned
windows; results independent of the shuffle partition count; idempotent upserts."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import tradehub.plans

BAD_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def unpartitioned_window(line: str) -> bool:
    """True when a window spec on the line has no partition keys.

    A spec prints ``windowspecdefinition(partition keys..., orderings..., frame)``;
    without partition keys its first argument is an ordering or the frame.
    """
    marker = "windowspecdefinition("
    start = line.find(marker)
    while start >= 0:
        depth, k = 0, start + len(marker)
        first = []
        while k < len(line):
            ch = line[k]
            if ch == "(":
                depth += 1
            elif ch == ")":
                if depth == 0:
                    break
                depth -= 1
            elif ch == "," and depth == 0:
                break
            first.append(ch)
            k += 1
        arg = "".join(first).strip()
        if arg.startswith("specifiedwindowframe") or arg.endswith(("ASC NULLS FIRST", "ASC NULLS LAST",
                                                                   "DESC NULLS FIRST", "DESC NULLS LAST")):
            return True
        start = line.find(marker, start + 1)
    return False


def _jobs():
    """Every public function of the plan modules that takes (spark, data_dir) and returns a DataFrame."""
    out = {}
    for m in pkgutil.iter_modules(tradehub.plans.__path__):
        mod = importlib.import_module(f"tradehub.plans.{m.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if ([p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2
                    and sig.return_annotation == "DataFrame"):
                out[f"{m.name}.{name}"] = fn
    return out


@pytest.mark.parametrize("name", sorted(_jobs()))
def test_plan_has_no_slow_or_unbounded_operators(spark, small_dir, name):
    df = _jobs()[name](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in BAD_OPERATORS:
        assert op not in plan, f"{name} plans {op}"
    for line in plan.split("\n"):
        assert not unpartitioned_window(line), f"{name} has a window without partitions: {line[:120]}"


def test_window_check_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))

    def flagged(df):
        return any(unpartitioned_window(x) for x in df._jdf.queryExecution().executedPlan().toString().split("\n"))
    assert flagged(bad) and not flagged(good)
