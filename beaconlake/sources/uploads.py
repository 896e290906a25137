"""Files that station owners upload: spectrum measurements and screenshots, their names, contents and quotas.

Uploads are rows of ``upload_id``, ``ts``, ``kind`` (``measurement`` or ``screenshot``), ``ip_address``,
``file_name`` and ``content``; :func:`read_upload_files` makes such rows from a folder of files.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.session import materialize

# Functions of this module run inside Python tasks; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Names: receiver (a letter and 2-8 letters or digits), then gain or frequency and rate, then epoch seconds.
SCAN_NAME = r"^([A-Za-z][A-Za-z0-9]{2,8})_g((\d*\.)?\d+|\d+\.)_(\d+)sec\.csv\z"
SCREENSHOT_NAME = r"^([A-Za-z][A-Za-z0-9]{2,8})_(\d+\.\d+)MHz_(\d+\.\d+)Msps_(\d+)sec\.(jpg|png)\z"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
LAST_SECOND = 253_402_300_799  # of the year 9999

# Accepted measurements allowed in 24 hours.
IP_QUOTA = 10
RECEIVER_QUOTA = 5
DAY = 86_400_000_000


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder as uploads, at the time of the file; images count as screenshots."""
    files = spark.read.format("binaryFile").load(folder)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.select(F.xxhash64("path").alias("upload_id"), F.col("modificationTime").alias("ts"),
                        F.when(name.rlike(r"(?i)\.(jpg|png)\z"), "screenshot").otherwise("measurement").alias("kind"),
                        F.lit(None).cast("string").alias("ip_address"), name.alias("file_name"), "content")


def _from_name(group: int, screenshot_group: int | None = None) -> Column:
    """Part of a valid file name; NULL for other names."""
    part = lambda pattern, g: F.nullif(F.regexp_extract("file_name", pattern, g), F.lit(""))
    scan = F.when(F.col("kind") == "measurement", part(SCAN_NAME, group))
    return scan if screenshot_group is None else scan.when(F.col("kind") == "screenshot", part(SCREENSHOT_NAME, screenshot_group))


def with_names(uploads: DataFrame) -> DataFrame:
    """Adds ``receiver``, ``ts_event`` and ``gain`` (0 for screenshots) from the file name, NULL where its form is invalid."""
    second = _from_name(4, 4).try_cast("long")
    gain = F.when((F.col("kind") == "screenshot") & F.col("receiver").isNotNull(), F.lit(0.0)).otherwise(_from_name(2).try_cast("double"))
    return (uploads.withColumn("receiver", _from_name(1, 1))
            .withColumn("ts_event", F.timestamp_seconds(F.when(second <= LAST_SECOND, second))).withColumn("gain", gain))


def spectrum_values(field: int) -> Column:
    """The numbers in one column (from 0) of a measurement's comma-separated lines, in file order; others are NULL."""
    lines = F.filter(F.split(F.col("content").cast("string"), "\r?\n"), lambda line: line != "")
    text = F.transform(lines, lambda line: F.get(F.split(line, ","), F.lit(field)))
    return F.transform(text, lambda t: F.when(t.rlike(_NUMBER), t.try_cast("double")))


def ingest_spectrum_scans(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Measurements: (accepted scans, uploads rejected for their name).

    Accepted rows: receiver, gain and event time from the file name, upload time, and the spectrum as
    (freq in Hz, power in dBm) pairs in file order, from the third and seventh of the seven headerless
    columns (date, time, Hz low, Hz high, Hz step, samples, dBm).
    """
    named = with_names(uploads.where("kind = 'measurement'"))
    pairs = F.arrays_zip(spectrum_values(2).alias("freq"), spectrum_values(6).alias("power"))
    accepted = named.where("receiver is not null and content is not null").select(
        "receiver", "gain", F.col("ts_event").alias("timestamp_event"), F.col("ts").alias("timestamp_upload"), pairs.alias("data"))
    return accepted, named.where("receiver is null").select("upload_id", "file_name", F.lit("invalid file name").alias("reason"))


def ingest_screenshots(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Screenshots: (images with receiver, event and upload time, frequency, rate, gain 0 and bytes; uploads rejected for their name)."""
    named = with_names(uploads.where("kind = 'screenshot'"))
    number = lambda group: F.regexp_extract("file_name", SCREENSHOT_NAME, group).cast("double")
    accepted = named.where("receiver is not null and content is not null").select(
        "receiver", F.col("ts_event").alias("timestamp_event"), F.col("ts").alias("timestamp_upload"),
        number(2).alias("frequency_mhz"), number(3).alias("sample_rate_msps"), "gain", F.col("content").alias("data"))
    return accepted, named.where("receiver is null").select("upload_id", "file_name", F.lit("invalid file name").alias("reason"))


def _check_quota(uploads: DataFrame, key: str, quota: int) -> DataFrame:
    """Sets ``<key>_free``: whether fewer than ``quota`` uploads accepted for ``key`` lie in the 24 hours before.

    Goes through each key's uploads in order and remembers the last ``quota`` accepted times only. Whether the
    other quota allows an upload is taken from its column. ``moved`` tells whether a verdict changed.
    """
    free, other = f"{key}_free", "receiver_free" if key == "ip_address" else "ip_address_free"

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, recent = None, deque(maxlen=quota)
        for frame in frames:
            found = []
            for name, at, allowed, fixed in zip(frame[key], frame["at"], frame[other], frame["fixed"], strict=True):
                if name != current:
                    current, recent = name, deque(maxlen=quota)
                ok = len(recent) < quota or recent[0] < at - DAY
                if fixed or (ok and allowed):
                    recent.append(at)
                found.append(ok)
            moved = frame[free] != found
            frame[free] = found
            yield frame.assign(moved=moved)

    ordered = uploads.repartition(key).sortWithinPartitions(key, "at", "upload_id")
    return ordered.mapInPandas(check, uploads.schema)


def accepted_measurements(candidates: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """(upload_id, at, ip_address, receiver): the measurements that both quotas allow, and the ``earlier`` ones.

    Whether an upload is accepted depends on those accepted before it, for its address and for its receiver.
    The two quotas are checked in turn, each with the other's last verdicts, until no verdict changes. Since
    each verdict depends on earlier uploads only, just one set of verdicts agrees with itself: that of
    judging all uploads one by one. A round settles at least the first open upload of each chain.
    """
    columns = ["upload_id", F.unix_micros("ts").alias("at"), "ip_address", "receiver"]
    rows = candidates.select(*columns, F.lit(False).alias("fixed"))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*columns, F.lit(True).alias("fixed")))
    flags = {name: F.lit(True) for name in ("ip_address_free", "receiver_free", "moved")}
    rows = rows.withColumns(flags)
    while True:
        rows = materialize(_check_quota(_check_quota(rows, "ip_address", IP_QUOTA), "receiver", RECEIVER_QUOTA))
        if rows.where("moved and not fixed").isEmpty():
            return rows.where("fixed or (ip_address_free and receiver_free)").select("upload_id", "at", "ip_address", "receiver")


def _quota_used(uploads: DataFrame, accepted: DataFrame, key: str, quota: int) -> DataFrame:
    """Adds ``<key>_full``: whether ``quota`` accepted measurements of ``key`` lie in the 24 hours before an upload.

    Accepted ones are listed by key and day; the quota itself keeps these lists short.
    """
    day = F.floor(F.col("at") / DAY)
    lists = (accepted.select(key, F.struct("at", "upload_id").alias("a"), F.explode(F.array(day, day + 1)).alias("day"))
             .groupBy(key, "day").agg(F.collect_list("a").alias("recent")))
    before = F.filter("recent", lambda a: (a["at"] >= F.col("at") - DAY) & (a < F.struct("at", "upload_id")))
    return (uploads.withColumn("day", day).join(lists, [key, "day"], "left")
            .withColumn(f"{key}_full", F.coalesce(F.size(before) >= quota, F.lit(False))).drop("day", "recent"))


def judge_uploads(uploads: DataFrame, receivers: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """One row per upload: upload_id, ts, kind, ``verdict``, receiver, ts_event and gain, as if judged one by one by (ts, upload_id).

    The verdict is the first that applies: MISSING FILE (no name or no content), INVALID NAME, IP LIMIT (10
    or more accepted measurements of this address in the 24 hours before, both ends included), RECEIVER LIMIT
    (likewise 5 of this receiver), UNKNOWN RECEIVER (no ``src_call`` in ``receivers``), else OK. Screenshots use up
    no quota. ``earlier`` holds measurements accepted by previous runs (upload_id, ts, ip_address, receiver).
    """
    missing = F.coalesce(F.col("file_name") == "", F.lit(True)) | F.col("content").isNull()
    known = receivers.select(F.col("src_call").alias("receiver"), F.lit(True).alias("known")).distinct()
    rows = with_names(uploads.select("upload_id", "ts", "kind", "ip_address", "file_name", missing.alias("missing")))
    rows = materialize(rows.drop("file_name").join(known, "receiver", "left").withColumn("at", F.unix_micros("ts")))
    accepted = accepted_measurements(rows.where("kind = 'measurement' and known and not missing"), earlier)
    rows = _quota_used(_quota_used(rows, accepted, "ip_address", IP_QUOTA), accepted, "receiver", RECEIVER_QUOTA)
    verdict = (F.when(F.col("missing"), "MISSING FILE").when(F.col("receiver").isNull(), "INVALID NAME")
               .when(F.col("ip_address_full"), "IP LIMIT").when(F.col("receiver_full"), "RECEIVER LIMIT")
               .when(F.col("known").isNull(), "UNKNOWN RECEIVER").otherwise("OK"))
    return rows.select("upload_id", "ts", "kind", verdict.alias("verdict"), "receiver", "ts_event", "gain")


def spectrum_report(measurements: DataFrame) -> DataFrame:
    """How strong each frequency is at each station, against all stations with the same gain.

    ``measurements`` has receiver, gain and the arrays ``frequencies`` and ``powers``. Per (receiver, gain,
    frequency): the number of measurements with a value, median and greatest power, and ``network_power``,
    the median of all stations' medians.
    """
    points = measurements.select("upload_id", "receiver", "gain", F.explode(F.arrays_zip("frequencies", "powers")).alias("p"))
    own = (points.where("p.frequencies is not null and p.powers is not null")
           .groupBy("receiver", "gain", F.col("p.frequencies").alias("frequency"))
           .agg(F.countDistinct("upload_id").alias("measurements"), F.median("p.powers").alias("power"), F.max("p.powers").alias("power_max")))
    own = materialize(own)
    network = own.groupBy("gain", "frequency").agg(F.median("power").alias("network_power"))
    return own.join(network, ["gain", "frequency"]).select(
        "receiver", "gain", "frequency", "measurements", "power", "power_max", "network_power")
