"""Session settings and the shared storage root used for versioned tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock arithmetic, adaptive execution
# (runtime broadcast of small sides, partition coalescing, skew-join splits).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Settings fixed when the Spark context starts: checkpoints the jobs write
# (parsed document trees, roll-up levels) are removed once no longer referenced.
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "tradehub", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **STARTUP_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the settings to an existing session (jobs call this defensively)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for versioned tables, checkpoints and stream state.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    cp = sc.getCheckpointDir()
    if not cp:
        cp = spark.conf.get("spark.checkpoint.dir", None)
    if not cp:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for versioned tables")
        cp = tempfile.mkdtemp(prefix="tradehub-")
        sc.setCheckpointDir(cp)
        cp = sc.getCheckpointDir()
    return cp.rstrip("/") + "/tradehub"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used where one expensive intermediate (a parsed document tree) feeds
    several branches of a job: each branch then reads the written rows
    instead of re-running the parse.  A reliable checkpoint also cuts the
    lineage, so a lost executor costs a re-read, not a re-parse.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
