"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and odd", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tradehub-tests-")
    s = (SparkSession.builder.master("local[*]")
         .appName("tradehub-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    return os.path.join(_data_root(), request.param)


def raw_rows(spark, data_dir):
    """edi_documents as a list of dicts (small folders only)."""
    return [r.asDict() for r in spark.read.parquet(f"{data_dir}/edi_documents.parquet")
            .select("doc_id", "doc_type", "xml", "flag", "created_at", "file_name", "run_id").collect()]


def keyed(df, key_cols):
    """{key tuple or value: rest tuple} of a DataFrame's rows."""
    out = {}
    rest = [c for c in df.columns if c not in key_cols]
    for r in df.collect():
        k = tuple(r[c] for c in key_cols)
        out[k[0] if len(k) == 1 else k] = tuple(r[c] for c in rest)
    return out
