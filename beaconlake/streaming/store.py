"""Per-batch output folders, their resolution, and folding of old batches into one.

A store has a folder for each micro-batch. ``fold_batches`` writes what still counts of all finished batches
into one folder beside the store, so readers open that and the later batches only, however many there
have been. Nothing is deleted: folded batches may be removed by whatever rules the storage has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FOLD_AFTER = 50  # finished batches that a streaming run leaves unfolded


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes one micro-batch's rows; a replay of the same batch id replaces them."""
    (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch", *(partition_by or [])).parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    if not exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return [f.getPath().getName() for f in found if f.isDirectory()]


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name[6:]) for name in _names(spark, path) if name.startswith("batch="))


def _folded(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The last batch in the newest complete fold, and its folder. Folds that were interrupted don't count."""
    names = sorted(_names(spark, f"{path}-folded"), key=lambda name: int(name.split("-")[0]), reverse=True)
    complete = (n for n in names if exists(spark, f"{path}-folded/{n}/_SUCCESS"))
    name = next(complete, None)
    return name and (int(name.split("-")[0]), f"{path}-folded/{name}")


def fold_batches(spark: SparkSession, path: str, keys: list[str], partition_by: list[str] | None = None, after: int = FOLD_AFTER) -> bool:
    """Folds the finished batches of ``path`` once there are more than ``after`` of them; says whether it did.

    Of each key the rows of its newest batch stay. The newest batch of all is left out, as a restarted
    stream may write it again. Readers use a fold only when it is complete.
    """
    folded, batches = _folded(spark, path), _batch_ids(spark, path)[:-1]
    if sum(b > (folded[0] if folded else -1) for b in batches) <= after:
        return False
    rows = read_batches(spark, path, before=batches[-1] + 1)
    newest = F.max("batch").over(Window.partitionBy(*keys))
    rows = rows.withColumn("_newest", newest).where("batch = _newest").drop("_newest")
    rows.write.partitionBy(*(partition_by or [])).parquet(f"{path}-folded/{batches[-1]}-{uuid.uuid4().hex[:8]}")
    return True


def _read_folded(spark: SparkSession, path: str, folded: tuple[int, str], before: int | None) -> DataFrame:
    last, folder = folded
    if before is not None and before <= last:
        raise ValueError(f"batch {before} of {path} is folded already; does the stream have a new checkpoint?")
    later = [f"{path}/batch={b}" for b in _batch_ids(spark, path) if b > last and (before is None or b < before)]
    rows = spark.read.parquet(folder)
    return rows.unionByName(spark.read.option("basePath", path).parquet(*later)) if later else rows


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The stored rows with their ``batch``, of batches below ``before`` if given; None if nothing is stored."""
    if folded := _folded(spark, path):
        return _read_folded(spark, path, folded, before)
    if not exists(spark, path):
        return None
    if spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
            "pathGlobFilter", "*.parquet").load(path).select("path").isEmpty():
        return None  # batches without rows leave no files
    df = spark.read.parquet(path)
    return df if before is None else df.filter(F.col("batch") < before)


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """The row of each key from the newest batch."""
    payload = [c for c in df.columns if c not in keys and c != "batch"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col(order)).alias("_r"))
            .select(*keys, *[F.col("_r")[c].alias(c) for c in payload]))
