"""Loaders that turn raw registry and list rows (text as downloaded) into typed tables.

Each takes the raw rows as a DataFrame, so the same transform serves a
Parquet copy, a CSV or JSON file read by :mod:`beaconlake.sources.files`, or
a stream. Nothing is inferred: every column is cast explicitly, with
``try_cast`` where the source text may be malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEX = "^0*[0-9A-Fa-f]{1,8}$"


def hex_sql(col: str) -> str:
    """Hexadecimal text (either case) to INT; NULL when it is not hexadecimal or too large."""
    return f"CASE WHEN {col} RLIKE '{HEX}' THEN try_cast(try_cast(conv({col}, 16, 10) AS BIGINT) AS INT) END"


def hex_to_int(col: str) -> Column:
    return F.expr(hex_sql(col))


def load_device_registry(raw: DataFrame) -> DataFrame:
    """Device database: hex id to address; I/F/O to address type 1/2/3; tracked/identified flags."""
    return raw.selectExpr(
        f"{hex_sql('device_id')} AS address",
        "CAST(CASE device_type WHEN 'I' THEN 1 WHEN 'F' THEN 2 WHEN 'O' THEN 3 END AS SMALLINT) AS address_type",
        "aircraft_model AS model",
        "try_cast(aircraft_type AS SMALLINT) AS model_type",
        "registration",
        "cn",
        "tracked = 'N' AS is_notrack",
        "identified = 'N' AS is_noident",
    )


def load_aircraft_registry(raw: DataFrame) -> DataFrame:
    """Aircraft database: one row per address, the first by (registration, manufacturer, model)."""
    rows = raw.selectExpr(f"{hex_sql('icao24')} AS address", "registration", "manufacturername AS manufacturer",
                          "model").filter("address IS NOT NULL")
    return (rows.groupBy("address")
            .agg(F.expr("min(named_struct('registration', registration, 'manufacturer', manufacturer, "
                        "'model', model)) AS _r"))
            .selectExpr("address", "_r.registration", "_r.manufacturer", "_r.model"))


def load_pilot_devices(raw: DataFrame) -> DataFrame:
    """Pilot device list: address, registration, competition number, model, validity, pilot."""
    rows = raw.selectExpr(
        f"{hex_sql('id')} AS address", "name AS registration", "competition_id AS cn", "aircraft.name AS model",
        "try_cast(until AS TIMESTAMP) AS until", "account.name AS pilot",
    ).distinct()
    # Rows per address are few; keep the one valid longest, then the smallest registration.
    w = Window.partitionBy("address").orderBy(F.col("until").desc_nulls_last(), F.col("registration").asc_nulls_last(),
                                              F.col("cn").asc_nulls_last(), F.col("model").asc_nulls_last(),
                                              F.col("pilot").asc_nulls_last())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


# Fixed-width layout of a device-file record: field, 1-based start, length.
HEX_RECORD_LENGTH = 172
HEX_FIELDS = [("address", 1, 6), ("owner", 7, 21), ("airport", 28, 21), ("model", 49, 21),
              ("registration", 70, 7), ("cn", 77, 3), ("radio", 80, 7)]


def load_hex_registry(lines: DataFrame) -> DataFrame:
    """Hex-encoded fixed-width device file: 172 hex digits -> 86 Latin-1 characters -> seven fields."""
    records = (
        lines.filter(f"length(line) = {HEX_RECORD_LENGTH}")
        .selectExpr("decode(unhex(line), 'ISO-8859-1') AS rec")
        .filter("rec IS NOT NULL")
        .distinct()
    )
    fields = [f"trim(substring(rec, {start}, {length})) AS {name}" for name, start, length in HEX_FIELDS]
    out = records.selectExpr(*fields)
    return out.selectExpr(f"{hex_sql('address')} AS address", *[n for n, _, _ in HEX_FIELDS[1:]]).distinct()


def _coordinate_sql(col: str, deg_len: int, negative: str) -> str:
    value = (f"(try_cast(substring({col}, 1, {deg_len}) AS DOUBLE)"
             f" + try_cast(substring({col}, {deg_len + 1}, 6) AS DOUBLE) / 60D)")
    return f"CASE WHEN substring({col}, {deg_len + 7}, 1) = '{negative}' THEN -{value} ELSE {value} END"


WAYPOINT_FIELDS = ["name", "code", "country", "lat", "lon", "elev", "style", "rwdir", "rwlen", "rwwidth", "freq",
                   "description"]


def load_airports(raw: DataFrame) -> DataFrame:
    """Merged waypoint rows to airports: repeated headers, empty and duplicate rows dropped;
    ``DDMM.mmmN`` / ``DDDMM.mmmE`` to signed degrees; elevation unit cut off (metres)."""
    some_field = " OR ".join(f"coalesce({c}, '') != ''" for c in WAYPOINT_FIELDS)
    rows = raw.selectExpr(*WAYPOINT_FIELDS).filter(f"NOT (name = 'name' AND code = 'code') AND ({some_field})")
    return rows.distinct().selectExpr(
        "name", "code", "country AS iso2",
        f"{_coordinate_sql('lon', 3, 'W')} AS lon",
        f"{_coordinate_sql('lat', 2, 'S')} AS lat",
        "try_cast(substring(elev, 1, length(elev) - 1) AS DOUBLE) AS altitude",
        "try_cast(style AS SMALLINT) AS style",
    )


def load_address_blocks(raw: DataFrame) -> DataFrame:
    """Allocated 24-bit address ranges per country (inclusive); reserved/unallocated rows dropped."""
    return raw.filter("iso2 != ''").selectExpr(
        "iso2", f"{hex_sql('lower_limit')} AS lower_limit", f"{hex_sql('upper_limit')} AS upper_limit")


# The sixteen aircraft-type columns of a registration rule, in type order 0-15.
RULE_TYPE_COLUMNS = ["unknown", "glider", "tow_plane", "helicopter", "parachute", "drop_plane", "hang_glider",
                     "para_glider", "powered_aircraft", "jet_aircraft", "ufo", "balloon", "airship", "uav",
                     "ground_support", "static_object"]


def load_registration_rules(raw: DataFrame) -> DataFrame:
    """Registration patterns per country with the allowed aircraft types folded into one array."""
    types = ", ".join(f"CAST({c} AS SMALLINT)" for c in RULE_TYPE_COLUMNS)
    return raw.selectExpr("iso2", "regex", "description", f"array_compact(array({types})) AS aircraft_types")


def load_firmware_releases(raw: DataFrame) -> DataFrame:
    """Firmware versions as numbers with release and expiry dates (9999-12-31: never expires)."""
    return raw.selectExpr("try_cast(version AS DOUBLE) AS version", "try_cast(release_date AS DATE) AS release_date",
                          "try_cast(expiry_date AS DATE) AS expiry_date")


def load_hardware_models(raw: DataFrame) -> DataFrame:
    """Hardware versions (base 10, zero padded) with device type, manufacturer and model."""
    return raw.selectExpr("try_cast(hwver AS INT) AS hwver", "devtype", "manufacturer", "model")


def load_receiver_setups(raw: DataFrame) -> DataFrame:
    """Static antenna, filter, amplifier and dongle per receiver; texts stay as they are, also empty ones."""
    return raw.select("receiver", "antenna", "filter", "amplifier", "dongle")


def load_country_shapes(raw: DataFrame, key: str = "iso_a2_eh") -> DataFrame:
    """One row per polygon part with its rings (outer first) and the outer ring's bounding box."""
    parts = raw.select(F.col(key).cast("string").alias(key), F.posexplode("geom").alias("part", "rings"))
    outer = F.col("rings")[0]
    return parts.select(
        key,
        F.col("part").cast("int").alias("part"),
        "rings",
        F.array_min(F.transform(outer, lambda p: p["lon"])).alias("lon_min"),
        F.array_max(F.transform(outer, lambda p: p["lon"])).alias("lon_max"),
        F.array_min(F.transform(outer, lambda p: p["lat"])).alias("lat_min"),
        F.array_max(F.transform(outer, lambda p: p["lat"])).alias("lat_max"),
    )
