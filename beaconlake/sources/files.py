"""File inputs: terrain height grids, service logs, upload quotas and raw registry files.

Every loader lists the files with Spark's ``binaryFile`` or ``text`` sources,
so files are spread over tasks; only the terrain decoding needs Python code,
which runs per file in ``mapInPandas``.
"""

from __future__ import annotations

import re

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, ShortType, StringType, StructField, StructType

# Functions of this module run inside Python tasks; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---- terrain ------------------------------------------------------------------------

# A height-grid file name gives its south-west corner, e.g. N35E129.hgt.
HGT_NAME = re.compile(r"([NS])(\d{2})([EW])(\d{3})\.hgt$", re.IGNORECASE)
# Void cells of a height grid.
HGT_VOID = -32768

TILE_SCHEMA = StructType([
    StructField("file", StringType()), StructField("x0", DoubleType()), StructField("y0", DoubleType()),
    StructField("dx", DoubleType()), StructField("dy", DoubleType()), StructField("width", IntegerType()),
    StructField("height", IntegerType()), StructField("values", ArrayType(ShortType())),
])


def _cut_tiles(batches, tile: int):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            m = HGT_NAME.search(path)
            if m is None:
                continue
            lat0 = int(m.group(2)) * (1 if m.group(1).upper() == "N" else -1)
            lon0 = int(m.group(4)) * (1 if m.group(3).upper() == "E" else -1)
            if len(content) % 2:
                continue
            grid = np.frombuffer(content, dtype=">i2")
            n = int(round(np.sqrt(grid.size)))
            if n * n != grid.size or n < 2:
                continue
            grid = grid.reshape(n, n)
            step = 1.0 / (n - 1)
            # The last row and column repeat the neighbouring files' first ones; keep n - 1.
            core = grid[: n - 1, : n - 1]
            for r0 in range(0, n - 1, tile):
                for c0 in range(0, n - 1, tile):
                    block = core[r0:r0 + tile, c0:c0 + tile]
                    h, w = block.shape
                    vals = block.astype(np.int32).ravel()
                    values = [None if v == HGT_VOID else int(v) for v in vals]
                    out.append((path, lon0 - step / 2 + c0 * step, lat0 + 1 + step / 2 - (r0 + h) * step,
                                step, step, w, h, values))
        yield pd.DataFrame(out, columns=TILE_SCHEMA.fieldNames())


def load_elevation_tiles(grids: DataFrame, tile: int = 100) -> DataFrame:
    """Cuts every ``.hgt`` grid (``path``, ``content``) into ``tile`` x ``tile`` pixel tiles (one row each).

    Cells are big-endian int16 metres, rows from the north edge; -32768 (void) becomes NULL.
    ``x0``/``y0`` are the tile's west and south edges in degrees. A grid's last row and
    column repeat its neighbours' first ones and are left out. Files with another name or shape give no
    tiles; :func:`beaconlake.operators.terrain.rejected_files` lists them. Read a folder of grids with
    Spark's ``binaryFile`` source.
    """
    return grids.where("content IS NOT NULL").select("path", "content").mapInPandas(lambda it: _cut_tiles(it, tile), TILE_SCHEMA)


# ---- service logs -------------------------------------------------------------------

ACCESS_SCHEMA = StructType([StructField(n, StringType()) for n in (
    "time_local", "remote_addr", "request", "status", "body_bytes_sent", "http_referer", "http_user_agent",
    "request_time", "upstream_response_time", "upstream_addr", "upstream_status")])
DATABASE_SCHEMA = StructType([StructField("timestamp", StringType()), StructField("message", StringType())])
# Report selections carried in the referrer's query string.
SELECTIONS = {"country": r"var\-sel_country=([A-Za-z0-9]+)", "airport": r"var\-sel_airport=([A-Za-z0-9\-%]+)",
              "sender": r"var\-sel_sender=([A-Z0-9]+)", "receiver": r"var\-sel_receiver=([A-Za-z0-9]+)"}


def enrich_service_logs(lines: DataFrame, kind: str) -> DataFrame:
    """JSON log lines (column ``line``) to typed rows: event time, and for web access logs the
    country, airport, sender and receiver selected in the referring report (NULL when absent)."""
    if kind == "access":
        rec = F.from_json("line", ACCESS_SCHEMA)
        rows = lines.select(rec.alias("r")).select("r.*")
        ts = F.try_to_timestamp(F.col("time_local"), F.lit("d/MMM/yyyy:HH:mm:ss Z"))
        sel = [F.nullif(F.regexp_extract(F.coalesce("http_referer", F.lit("")), p, 1), F.lit("")).alias(k)
               for k, p in SELECTIONS.items()]
        return rows.select(ts.alias("ts"), "remote_addr", "request", F.col("status").try_cast("int").alias("status"),
                           "http_referer", *sel)
    if kind == "database":
        rec = F.from_json("line", DATABASE_SCHEMA)
        rows = lines.select(rec.alias("r")).select("r.*")
        ts = F.try_to_timestamp(F.regexp_replace("timestamp", r" UTC$", ""), F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
        return rows.select(ts.alias("ts"), "message")
    raise ValueError(f"unknown log kind {kind!r}")


# ---- admission ----------------------------------------------------------------------

# Per-IP and per-receiver upload quotas over the last 24 hours.
IP_QUOTA = 10
RECEIVER_QUOTA = 5


def _accepted_in_day_before(attempts: DataFrame, accepted: DataFrame, key: str, name: str) -> DataFrame:
    """(key, ts, name): uploads accepted for ``key`` in the 24 hours before each attempt.

    An accepted upload counts 1 from its own time on and -1 from a day later, so the figure is a running sum
    over time: hourly totals give the sum of all earlier hours, and only the attempt's own hour is summed row
    by row. No history row is paired with an attempt, and a busy key is spread over its hours.
    """
    at = F.unix_micros("ts")
    steps = F.array(F.struct(at.alias("at"), F.lit(1).alias("step")),
                    F.struct((at + 86_400_000_000).alias("at"), F.lit(-1).alias("step")))
    rows = accepted.select(key, F.explode(steps).alias("s")).select(key, "s.at", "s.step", F.lit(None).cast("timestamp").alias("ts"))
    rows = rows.unionByName(attempts.select(key, at.alias("at"), F.lit(0).alias("step"), "ts").distinct())
    rows = rows.where(F.col(key).isNotNull()).withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    earlier = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(key, "hour").agg(F.sum("step").alias("net")).select(
        key, "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    own_hour = Window.partitionBy(key, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("within", F.coalesce(F.sum("step").over(own_hour), F.lit(0))).where("ts is not null")
    return summed.join(hours, [key, "hour"]).select(key, "ts", (F.col("before") + F.col("within")).alias(name))


def admit_uploads(candidates: DataFrame, accepted: DataFrame, receivers: DataFrame) -> DataFrame:
    """Verdict per upload (upload_id, ip_address, receiver, ts): IP quota, then receiver quota, then
    unknown receiver, else OK. ``accepted`` holds earlier accepted uploads (ip_address, receiver, ts);
    those of the 24 hours before an upload count towards its quotas."""
    known = receivers.select(F.col("src_call").alias("receiver")).distinct().withColumn("_known", F.lit(True))
    out = (candidates.join(_accepted_in_day_before(candidates, accepted, "ip_address", "_ip_address_n"), ["ip_address", "ts"], "left")
           .join(_accepted_in_day_before(candidates, accepted, "receiver", "_receiver_n"), ["receiver", "ts"], "left")
           .join(known, "receiver", "left"))
    ip_n = F.coalesce(F.col("_ip_address_n"), F.lit(0))
    rx_n = F.coalesce(F.col("_receiver_n"), F.lit(0))
    verdict = (F.when(ip_n >= IP_QUOTA, F.lit("REJECTED: IP QUOTA"))
               .when(rx_n >= RECEIVER_QUOTA, F.lit("REJECTED: RECEIVER QUOTA"))
               .when(F.col("_known").isNull(), F.lit("REJECTED: UNKNOWN RECEIVER")).otherwise(F.lit("OK")))
    return out.select("upload_id", "ip_address", "receiver", "ts", ip_n.alias("ip_uploads_24h"),
                      rx_n.alias("receiver_uploads_24h"), verdict.alias("verdict"))



# ---- raw registry files ------------------------------------------------------------


def read_raw_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", header: bool = True) -> DataFrame:
    """Registry or list CSV files as text columns (no inference), for the loaders in ``loaders``.

    Doubled quotes inside quoted fields are unescaped (``escape='"'``); empty fields, quoted or
    not, are read as '' (Spark cannot tell the two apart, so none becomes NULL). Several files (a folder or glob) are read as one table; repeated header rows of merged
    files stay rows and are dropped by the loaders. Legacy encodings such as windows-1251 need
    ``spark.sql.legacy.javaCharsets=true`` in the session.
    """
    return (spark.read.option("header", header).option("escape", '"').option("encoding", encoding)
            .option("emptyValue", "").option("nullValue", "\u0000").option("inferSchema", False).csv(path))


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON file holding one array of objects (or JSON lines), one row per object."""
    return spark.read.option("multiLine", True).json(path)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


GEOJSON_SCHEMA = ("features array<struct<properties: map<string, string>, "
                  "geometry: struct<type: string, coordinates: string>>>")


def read_geojson_polygons(spark: SparkSession, path: str, key: str) -> DataFrame:
    """GeoJSON feature collections to (``key``, geom) rows, geom as polygons -> rings -> points.

    Polygon and MultiPolygon geometries are both read as multipolygons; the ``key`` property
    names each row. The result feeds ``loaders.load_country_shapes(..., key)``.
    """
    doc = spark.read.option("multiLine", True).schema(GEOJSON_SCHEMA).json(path)
    feats = doc.selectExpr("explode(features) AS f")
    point = "transform(ring, p -> named_struct('lon', CAST(p[0] AS DOUBLE), 'lat', CAST(p[1] AS DOUBLE)))"
    return feats.selectExpr(
        f"f.properties['{key}'] AS {key}",
        "CASE WHEN f.geometry.type = 'Polygon' "
        "THEN array(from_json(f.geometry.coordinates, 'array<array<array<double>>>')) "
        "ELSE from_json(f.geometry.coordinates, 'array<array<array<array<double>>>>') END AS _polys",
    ).selectExpr(key, f"transform(_polys, poly -> transform(poly, ring -> {point})) AS geom")
