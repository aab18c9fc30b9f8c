"""Shared inputs of the query plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.operators import sections, shred
from tradehub.session import apply_conf, materialize
from tradehub.sources.tables import spread, table

DEFAULT_AS_OF = "2024-07-01 00:00:00"
DEFAULT_RUN_ID = "100000001"


def raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return spread(table(spark, data_dir, "edi_documents"), "doc_id")


def parsed(spark: SparkSession, data_dir: str, doc_type: str, flags: tuple[str, ...] | None = None,
           reuse: bool = False, nested_lots: bool = False) -> DataFrame:
    """Parseable documents of one type with their tree in ``doc``.

    ``flags`` keeps only documents in those states; the filter reaches the
    Parquet scan, so other documents are never parsed.  ``reuse`` writes the
    parsed rows once (see ``materialize``) for jobs that read them in several
    branches; single-branch jobs stream straight from the scan.  ``nested_lots``
    adds the lots that receipt lines name deeper inside them.
    """
    raw = raw_documents(spark, data_dir)
    if flags:
        raw = raw.filter(F.col("flag").isin(*flags))
    if nested_lots:
        raw = sections.with_nested_lots(raw.filter(F.col("doc_type") == doc_type))
    docs = shred.parseable(raw, doc_type)
    return materialize(docs) if reuse else docs


def as_of_ts(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def age_days(as_of: str, ts: Column) -> Column:
    """Calendar days between the dates of ``as_of`` and ``ts``."""
    return F.datediff(F.to_date(as_of_ts(as_of)), F.to_date(ts)).cast("int")
