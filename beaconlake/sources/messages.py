"""Ingestion of decoded position and status messages (batch or stream).

Messages are read with their declared schema (never inferred). Rows that
lack a required message field (a NULL) go to an ``errors``
table with the row rendered as JSON; valid rows are appended unchanged to a
store partitioned by UTC date. Streams write through ``foreachBatch`` with a
checkpoint, and each micro-batch is written idempotently (keyed by batch id),
so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, ShortType, StringType, StructField, StructType,
                               TimestampType)

POINT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


POSITIONS_SCHEMA = _schema([
    ("ts", TimestampType()), ("src_call", StringType()), ("dst_call", StringType()), ("receiver", StringType()),
    ("receiver_time", StringType()), ("symbol_table", StringType()), ("symbol_code", StringType()),
    ("course", ShortType()), ("speed", ShortType()), ("altitude", IntegerType()), ("address_type", ShortType()),
    ("aircraft_type", ShortType()), ("is_stealth", BooleanType()), ("is_notrack", BooleanType()),
    ("address", IntegerType()), ("climb_rate", IntegerType()), ("turn_rate", DoubleType()), ("error", ShortType()),
    ("frequency_offset", DoubleType()), ("signal_quality", DoubleType()), ("gps_quality", StringType()),
    ("flight_level", DoubleType()), ("signal_power", DoubleType()), ("software_version", DoubleType()),
    ("hardware_version", ShortType()), ("original_address", IntegerType()), ("unparsed", StringType()),
    ("receiver_ts", TimestampType()), ("bearing", DoubleType()), ("distance", DoubleType()),
    ("normalized_quality", DoubleType()), ("location", POINT), ("elevation", IntegerType()),
    ("plausibility", ShortType()),
])

STATUSES_SCHEMA = _schema([
    ("ts", TimestampType()), ("src_call", StringType()), ("dst_call", StringType()), ("receiver", StringType()),
    ("receiver_time", StringType()), ("version", StringType()), ("platform", StringType()),
    ("cpu_load", DoubleType()), ("ram_free", DoubleType()), ("ram_total", DoubleType()), ("ntp_offset", DoubleType()),
    ("ntp_correction", DoubleType()), ("voltage", DoubleType()), ("amperage", DoubleType()),
    ("cpu_temperature", DoubleType()), ("visible_senders", ShortType()), ("latency", DoubleType()),
    ("senders", ShortType()), ("rf_correction_manual", ShortType()), ("rf_correction_automatic", DoubleType()),
    ("noise", DoubleType()), ("senders_signal_quality", DoubleType()), ("senders_messages", IntegerType()),
    ("good_senders_signal_quality", DoubleType()), ("good_senders", IntegerType()),
    ("good_and_bad_senders", IntegerType()), ("unparsed", StringType()), ("receiver_ts", TimestampType()),
])

REQUIRED = {
    "positions": ["ts", "src_call", "dst_call", "receiver", "receiver_time", "symbol_table", "symbol_code"],
    "statuses": ["ts", "src_call", "dst_call", "receiver", "receiver_time"],
}
SCHEMAS = {"positions": POSITIONS_SCHEMA, "statuses": STATUSES_SCHEMA}


def read_messages(spark: SparkSession, path: str, kind: str, streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed scan of a message folder (Parquet) as a batch or a stream, with the declared schema."""
    schema = SCHEMAS[kind]
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if _is_file(spark, path):
            # A file source watches a folder: watch the file's folder for exactly this name.
            parent, name = path.rstrip("/").rsplit("/", 1)
            return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def violation(kind: str):
    """Column naming the first NULL required field of a row (NULL for valid rows)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"NULL value in required column {c}")) for c in REQUIRED[kind]]
    return F.coalesce(*checks)


def split_valid(df: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, error rows as ts, raw_message, error_message)."""
    flagged = df.withColumn("_err", violation(kind))
    valid = flagged.filter(F.col("_err").isNull()).drop("_err")
    errors = flagged.filter(F.col("_err").isNotNull()).select(
        F.coalesce(F.col("ts"), F.current_timestamp()).alias("ts"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("raw_message"),
        F.col("_err").alias("error_message"))
    return valid, errors


def _write_batch(batch: DataFrame, batch_id: int, kind: str, store: str) -> None:
    valid, errors = split_valid(batch, kind)
    # Each micro-batch lands in its own sub-folder, overwritten on replay, so a batch
    # re-run after a failure replaces its own partial output instead of adding to it.
    (valid.withColumn("date", F.to_date("ts")).withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").partitionBy("batch", "date").option("partitionOverwriteMode", "dynamic")
     .parquet(f"{store}/{kind}"))
    (errors.withColumn("kind", F.lit(kind)).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .partitionBy("kind", "batch")
     .option("partitionOverwriteMode", "dynamic").parquet(f"{store}/errors"))


def ingest(spark: SparkSession, source: str, kind: str, store: str, checkpoint: str,
           max_files_per_trigger: int | None = None) -> None:
    """Streams ``source`` into ``store`` until the files present are consumed (available-now trigger).

    Progress is kept in ``checkpoint``; running again continues after the last committed batch.
    """
    stream = read_messages(spark, source, kind, streaming=True, max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda b, i: _write_batch(b, i, kind, store))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stored_messages(spark: SparkSession, store: str, kind: str) -> DataFrame:
    """The ingested valid rows (original columns only)."""
    return spark.read.schema(SCHEMAS[kind]).parquet(f"{store}/{kind}")


def stored_errors(spark: SparkSession, store: str) -> DataFrame:
    """The quarantined rows of all kinds; none if every message was valid."""
    schema = "ts timestamp, raw_message string, error_message string, kind string, batch int"
    return spark.read.schema(schema).parquet(f"{store}/errors")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
