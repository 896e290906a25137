"""Station setups, outages, service logs and the clustered history on small made-up rows."""

import datetime as dt

from beaconlake.operators import coverage, profiles
from beaconlake.sources import history, service_logs

FIELDS = "antenna string, filter string, amplifier string, dongle string"
NOON = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)


def test_a_beaconed_setup_replaces_the_static_one_as_a_whole(spark):
    stations = spark.createDataFrame([("Beacon",), ("Static",), ("static",)], "src_call string")
    hourly = spark.createDataFrame(
        [("Beacon", NOON, "old", "f", "a", "d", "c", "e", "w", "n"), ("Beacon", NOON + dt.timedelta(hours=1), None, "", *[None] * 5, "new")],
        f"src_call string, ts timestamp, {FIELDS}, club string, email string, website string, note string")
    static = spark.createDataFrame([("Beacon", "s", "s", "s", "s"), ("Static", "s", "", None, "x"), ("Gone", "s", "s", "s", "s")],
                                   f"receiver string, {FIELDS}")
    got = {r[0]: tuple(r)[1:] for r in profiles.station_setups(stations, hourly, static).collect()}
    assert got == {"Beacon": (None, "", *[None] * 5, "new"), "Static": ("s", "", None, "x", *[None] * 4), "static": (None,) * 8}


def test_outages_of_exactly_an_hour_and_open_ones(spark):
    minutes = [(0, 9), (59, 8), (119, 8), (119, 3), (119, None), (200, None), (259, 1)]
    rows = [("Rx", "OGNSDR", "S", NOON + dt.timedelta(minutes=m), n) for m, n in [*minutes, *minutes]]
    statuses = spark.createDataFrame(rows, "src_call string, dst_call string, receiver string, ts timestamp, senders_messages int")
    out = coverage.receiver_outages(statuses, NOON + dt.timedelta(minutes=319)).orderBy("ts_start").collect()
    assert [(r["duration"], r["rebooted"]) for r in out] == [(3600.0, False), (4860.0, None), (3600.0, None)]
    assert out[2]["ts_end"] is None
    assert coverage.receiver_outages(statuses, NOON + dt.timedelta(minutes=318)).count() == 2


def test_cell_edges_belong_to_the_cell_east_of_them(spark):
    values = [-0.05, 0.0, 0.1, 0.3, 0.7, 1.1, -0.1, -0.3, 57.9, 0.29999999999999993]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", coverage.cell("v").alias("n")).collect()
    assert [r["n"] for r in rows] == [-1, 0, 1, 3, 7, 11, -1, -3, 579, 2]
    assert all(r["n"] / 10 <= r["v"] < (r["n"] + 1) / 10 for r in rows)


def test_unreadable_log_lines_have_no_time(spark):
    time = '"time_local":"01/May/2026:10:00:00 +0200"'
    lines = [("access", f'{{{time},"status":503,"request_time":"-"}}'), ("access", f'{{{time},"status":"200'), ("access", f"[{{{time}}}]"),
             ("access", "null"), ("access", ""), ("database", f"{{{time}}}"), ("other", f"{{{time}}}"),
             ("database", '{"timestamp":"2026-05-01 08:59:59.999 UTC","error_severity":"PANIC"}')]
    typed = service_logs.typed_lines(spark.createDataFrame(lines, "source string, line string"))
    assert typed.where("ts is null").count() == 6
    (row,) = service_logs.service_log_1h(typed).collect()
    assert (row.ts.hour, row.requests, row.failed, row.visitors, row.request_time, row.database_lines, row.database_errors) == (
        8, 1, 1, 0, None, 1, 1)


def test_clustering_again_changes_nothing_and_keeps_repeats(spark, tmp_path):
    rows = [("B", NOON), ("A", NOON), ("B", NOON), ("A", NOON + dt.timedelta(days=1))]
    source, table = str(tmp_path / "source"), str(tmp_path / "t")
    spark.createDataFrame(rows, "src_call string, ts timestamp").write.parquet(source)
    for _ in range(2):
        history.append_messages(spark.read.parquet(source), table)
    assert history.stored_history(spark, table).where("clustered").count() == 0
    assert history.cluster_days(spark, table, dt.date(2026, 5, 2)) == ["day=2026-05-01"]
    assert history.cluster_days(spark, table, dt.date(2026, 5, 2)) == []
    got = history.describe_history(history.stored_history(spark, table)).collect()
    assert {(r.day.day, r.src_call, r.clustered, r.messages) for r in got} == {(1, "A", True, 1), (1, "B", True, 2), (2, "A", False, 1)}
    # Messages that arrive for a clustered day are read at once, and join it at the next clustering.
    spark.createDataFrame([("B", NOON), ("C", NOON)], "src_call string, ts timestamp").write.mode("append").parquet(source)
    history.append_messages(spark.read.parquet(source), table)
    assert history.stored_history(spark, table).count() == 6
    assert history.cluster_days(spark, table, dt.date(2026, 5, 2)) == ["day=2026-05-01"]
    history.append_messages(spark.read.parquet(source), table)
    assert history.cluster_days(spark, table, dt.date(2026, 5, 2)) == []
    got = history.describe_history(history.stored_history(spark, table)).collect()
    assert {(r.day.day, r.src_call, r.clustered, r.messages) for r in got} == {(1, "A", True, 1), (1, "B", True, 3), (1, "C", True, 1), (2, "A", False, 1)}
