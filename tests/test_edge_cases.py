"""Rows that once broke a job: long rule lists, missing blocks, empty results and malformed input."""

from pyspark.sql import functions as F

from beaconlake.operators.registry import match_registration_rule
from beaconlake.plans import jobs
from beaconlake.session import scratch_dir
from beaconlake.sources.uploads import ingest_spectrum_scans, read_upload_files
from beaconlake.sources.loaders import hex_to_int
from beaconlake.sources.messages import _write_batch, stored_errors
from tests.rows import fix, positions, statuses


def test_any_number_of_rules_and_any_characters(spark):
    rules = spark.range(6000).selectExpr("'XX' AS iso2", "'Q' || id || '-[A-Z]{2}' AS regex", "array(1) AS aircraft_types",
                                         "'' AS description")
    rules = rules.union(spark.createDataFrame([("YY", "O'[0-9]+", [1], ""), ("ZZ", "AB?C|D-1", [1], "")], rules.schema))
    names = ["Q5999-AB", "Q5999-A", "O'17", "AC", "ABC", "D-1", "", None]
    found = match_registration_rule(spark.createDataFrame([(n,) for n in names], "registration string"), rules)
    got = {r["registration"]: r["registration_iso2"] for r in found.collect()}
    assert got == dict(zip(names, ["XX", None, "YY", "ZZ", "ZZ", "ZZ", None, None], strict=True))


def test_errors_of_both_kinds_stay_apart(spark):
    store = scratch_dir(spark, "errors")
    _write_batch(positions(spark, [fix("FLR1", 0, 1, 9.0, 47.0)]), 0, "positions", store)
    assert stored_errors(spark, store).count() == 0
    _write_batch(positions(spark, [fix("FLR1", 0, 1, 9.0, 47.0, receiver_time=None)]), 0, "positions", store)
    _write_batch(statuses(spark, [{"src_call": None}]), 0, "statuses", store)
    assert {r["kind"] for r in stored_errors(spark, store).collect()} == {"positions", "statuses"}


def test_logbook_job_without_takeoffs(spark, sf0001):
    folder = scratch_dir(spark, "still")
    positions(spark, [fix("FLR1", 0, 1, 9.0, 47.0)]).write.parquet(f"{folder}/positions.parquet")
    spark.read.parquet(f"{sf0001}/waypoints.parquet").write.parquet(f"{folder}/waypoints.parquet")
    assert jobs.flight_logbook_refresh(spark, folder, scratch_dir(spark, "store")).count() == 0


def test_short_scan_line_gives_empty_values(spark, tmp_path):
    (tmp_path / "Rxalpha_g20_1780000000sec.csv").write_text("2026-06-01, 10:00:00, 868000000, 1, 1, 1, -50.5\n2026-06-01, 10:0")
    scans, _ = ingest_spectrum_scans(read_upload_files(spark, str(tmp_path)))
    assert [tuple(p) for p in scans.first()["data"]] == [(868000000.0, -50.5), (None, None)]


def test_long_hex_ids_are_null(spark):
    df = spark.createDataFrame([("FFFFFFFF",), ("4B1234",), ("F" * 40,)], "h string").select(hex_to_int("h").alias("v"))
    assert [r["v"] for r in df.collect()] == [None, 0x4B1234, None]
    assert df.where(F.col("v").isNull()).count() == 2
