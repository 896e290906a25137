"""Hourly report from the JSON log lines of the web server and the database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.operators.rollups import bucket
from beaconlake.sources.files import SELECTIONS

FIELDS = ["time_local", "remote_addr", "status", "request_time", "http_referer", "timestamp", "error_severity"]
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Log lines (``source``, ``line``) with their fields and time ``ts``; ``ts`` is NULL for unreadable lines.

    A line is readable if it is a whole JSON object with a valid time in the format of its source.
    """
    schema = ", ".join(f"{f} string" for f in [*FIELDS, "_corrupt_record"])
    rows = lines.select("source", "line", F.from_json("line", schema).alias("r"))
    whole = F.col("line").rlike(r"^\s*\{") & F.col("r._corrupt_record").isNull()
    ts = (F.when(whole & (F.col("source") == "access"), F.try_to_timestamp("r.time_local", F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
          .when(whole & (F.col("source") == "database"), F.try_to_timestamp("r.timestamp", F.lit("yyyy-MM-dd HH:mm:ss.SSS 'UTC'"))))
    return rows.select("source", "line", ts.alias("ts"), *[f"r.{f}" for f in FIELDS[1:5]], "r.error_severity")


def service_log_1h(typed: DataFrame) -> DataFrame:
    """Per hour: requests, failures, visitors, mean request time, distinct report selections, database lines and errors.

    Takes the rows of :func:`typed_lines`; those without a time are left out.
    """
    web = F.col("source") == "access"
    selected = {f"sel_{k}": F.nullif(F.regexp_extract("http_referer", p, 1), F.lit("")) for k, p in SELECTIONS.items()}
    rows = typed.where("ts is not null").select(
        bucket("1 hour").alias("hour"), web.alias("web"), F.when(web, F.col("remote_addr")).alias("visitor"),
        F.col("status").try_cast("int").alias("status"), "error_severity",
        F.when(web & F.col("request_time").rlike(NUMBER), F.trim("request_time").try_cast("double")).alias("seconds"),
        *[F.when(web, c).alias(name) for name, c in selected.items()])
    return rows.groupBy("hour").agg(
        F.count_if("web").alias("requests"), F.count_if(F.col("web") & F.col("status").between(500, 599)).alias("failed"),
        F.countDistinct("visitor").alias("visitors"), F.avg("seconds").alias("request_time"),
        F.countDistinct("sel_country").alias("countries"), F.countDistinct("sel_airport").alias("airports"),
        F.countDistinct("sel_sender").alias("senders"), F.countDistinct("sel_receiver").alias("receivers"),
        F.count_if(~F.col("web")).alias("database_lines"),
        F.count_if(~F.col("web") & F.col("error_severity").isin("ERROR", "FATAL", "PANIC")).alias("database_errors"),
    ).withColumnRenamed("hour", "ts")
