"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job needs for correct results (UTC calendar) and for runtime
# re-planning of joins and skewed shuffles.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Put the session on the UTC calendar; days, hours and text times are UTC."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings above, for tests, benchmarks and local runs."""
    builder = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.driver.memory", "8g")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    for key, value in {**REQUIRED_CONF, **RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage; ``fallback`` is used only
    where it is unset (local runs and tests), and is then also registered with
    the SparkContext so ``DataFrame.checkpoint()`` works.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job run, inside the shared checkpoint folder of the session.

    Where ``spark.checkpoint.dir`` is unset and Spark runs locally (tests, a
    laptop), a new temporary folder is made and registered as checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        base = checkpoint_dir(spark, tempfile.mkdtemp(prefix="beaconlake-"))
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoints ``df`` into the session's shared checkpoint folder and returns the stored copy.

    Used for small intermediate tables that a plan reads several times (detected
    events, snapshots): the copy cuts the lineage, so later steps neither repeat
    the work nor grow the plan, and a lost executor recomputes nothing upstream.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
        else:
            scratch_dir(spark, "checkpoint")
    return df.checkpoint(eager=True)
