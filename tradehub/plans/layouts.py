"""What documents hold beyond the elements the jobs know: sections, header fields, and each partner's use of fields.

These jobs read live documents and the trial documents of partners that are being set up, told apart by ``table_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradehub.operators.sections import sections
from tradehub.plans.common import raw_documents
from tradehub.session import apply_conf
from tradehub.sources.store import publish
from tradehub.sources.tables import spread, table


def all_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sections of every parseable live and trial document."""
    apply_conf(spark)
    docs = {"edi_documents": raw_documents(spark, data_dir), "trial_documents": spread(table(spark, data_dir, "trial_documents"), "doc_id")}
    live, trial = (df.select(F.lit(name).alias("table_name"), "doc_id", "doc_type", "xml") for name, df in docs.items())
    return sections(live.unionByName(trial))


def document_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged section with the positions of its ancestors, to see what a removed document must take along."""
    staged = all_sections(spark, data_dir).filter(F.col("staged") & (F.col("section") != ""))
    return staged.select("table_name", "doc_id", "section", "positions", "doc_type")


def stage_header_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header field with its section: carriers, contacts, terms, weights and whatever else a partner sends.

    The rows are written as one table per document type and section.
    """
    header = all_sections(spark, data_dir).filter((F.col("section") == "Header") | F.col("section").startswith("Header/"))
    rows = header.select("table_name", "doc_id", "doc_type", "section", "positions", F.explode("fields").alias("f"))
    rows = rows.select("table_name", "doc_id", "doc_type", "section", "positions", "f.field", "f.field_pos", "f.value")
    return publish(spark, "header_sections", rows, data_dir, partition_by=("doc_type", "section")).select(
        "table_name", "doc_id", "section", "positions", "field", "field_pos", "value")


def profile_fields(rows: DataFrame) -> DataFrame:
    """How often and how variously each partner fills each field.

    Rows are first combined by value, then by path, so a partner with a large share of all documents is added up in every
    task.  The root of each document has an entry without a path, which counts the partner's documents.
    """
    group = ["doc_type", "partner"]
    at = F.concat_ws("/", F.when(F.col("section") != "", F.col("section")), "f.field")
    root = F.when(F.col("section") == "", F.array(F.lit(None).cast(dict(rows.dtypes)["fields"][len("array<"):-1])))
    fields = rows.select(*group, "section", F.explode(F.concat(F.coalesce(root, F.array().cast(dict(rows.dtypes)["fields"])), "fields")).alias("f"))
    values = fields.select(*group, F.when(F.col("f").isNotNull(), at).alias("path"), "f.value", "f.first_filled").groupBy(*group, "path", "value").agg(
        F.count("*").alias("rows"), F.count_if("first_filled").alias("filled_documents"))
    filled = F.col("value").isNotNull()
    paths = values.groupBy(*group, "path").agg(
        F.sum("rows").alias("rows"), F.sum("filled_documents").alias("filled_documents"), F.coalesce(F.sum(F.when(filled, F.col("rows"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"), F.coalesce(F.max(F.length("value")), F.lit(0)).alias("longest"))
    documents = F.sum(F.when(F.col("path").isNull(), F.col("rows"))).over(Window.partitionBy(*group))
    return paths.withColumn("documents", documents).filter("path is not null").select(
        *group, "path", "documents", "filled_documents", "filled", "distinct_values", "longest")


def partner_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that each trading partner sends: how often it is filled, with how many values and of what length."""
    return profile_fields(all_sections(spark, data_dir))
