"""Upload admission and service-log enrichment on hand-built rows."""

import datetime as dt

from beaconlake.sources import files

UTC = dt.timezone.utc
T = dt.datetime(2026, 6, 10, 12, 0, tzinfo=UTC)


def test_quotas_and_unknown_receivers(spark):
    def hours(h: float) -> dt.datetime:
        return T + dt.timedelta(hours=h)

    # Made-up upload history: ten uploads from one address within a day, five for one receiver.
    history = [("10.0.0.1", f"Rx{i}", hours(-i - 0.5)) for i in range(10)] + [("10.0.0.9", "Rxfull", hours(-i - 0.5)) for i in range(5)]
    history.append(("10.0.0.2", "Rxold", hours(-30)))
    accepted = spark.createDataFrame(history, "ip_address string, receiver string, ts timestamp")
    candidates = spark.createDataFrame([
        (1, "10.0.0.1", "Rx1", T), (2, "10.0.0.9", "Rxfull", T), (3, "10.0.0.2", "Rxold", T),
        (4, "10.0.0.3", "Nobody", T), (5, "10.0.0.3", "Rx2", T)], "upload_id int, ip_address string, receiver string, "
                                                                   "ts timestamp")
    receivers = spark.createDataFrame([(f"Rx{i}",) for i in range(10)] + [("Rxfull",), ("Rxold",)], "src_call string")
    got = {r["upload_id"]: r["verdict"] for r in files.admit_uploads(candidates, accepted, receivers).collect()}
    assert got == {1: "REJECTED: IP QUOTA", 2: "REJECTED: RECEIVER QUOTA", 3: "OK",
                   4: "REJECTED: UNKNOWN RECEIVER", 5: "OK"}


def test_quota_counts_match_plain_counting(spark):
    # Made-up uploads: times at and around whole hours and exactly one day apart, repeated ones included.
    times = [T + dt.timedelta(hours=h, microseconds=u) for h in (-49, -25, -24, -23.5, -3, -1, 0, 0, 1, 24) for u in (-1, 0, 1)]
    history = [(f"10.0.0.{i % 2}", f"Rx{i % 3}", t) for i, t in enumerate(times)]
    attempts = [(i, f"10.0.0.{i % 3}", f"Rx{i % 4}", t) for i, t in enumerate(times)]
    rows = files.admit_uploads(
        spark.createDataFrame(attempts, "upload_id int, ip_address string, receiver string, ts timestamp"),
        spark.createDataFrame(history, "ip_address string, receiver string, ts timestamp"),
        spark.createDataFrame([("Rx0",)], "src_call string")).collect()
    got = {r["upload_id"]: (r["ip_uploads_24h"], r["receiver_uploads_24h"]) for r in rows}
    day = dt.timedelta(days=1)
    assert got == {i: (sum(h[0] == ip and t - day <= h[2] < t for h in history),
                       sum(h[1] == receiver and t - day <= h[2] < t for h in history))
                   for i, ip, receiver, t in attempts}


def test_access_log_selections(spark):
    # Made-up access log lines.
    lines = spark.createDataFrame([
        ('{"time_local":"10/Jun/2026:12:00:05 +0200","remote_addr":"10.1.1.1","request":"GET /d HTTP/1.1",'
         '"status":"200","http_referer":"https://x.invalid/d?var-sel_country=DE&var-sel_airport=Some%20Field'
         '&var-sel_sender=FLR0A0B0C&var-sel_receiver=Rxalpha"}',),
        ('{"time_local":"bad","remote_addr":"10.1.1.2","request":"GET / HTTP/1.1","status":"404","http_referer":"-"}',),
    ], "line string")
    rows = sorted(files.enrich_service_logs(lines, "access").collect(), key=lambda r: r["remote_addr"])
    first, second = rows
    assert first["ts"] == dt.datetime(2026, 6, 10, 10, 0, 5)
    assert (first["country"], first["airport"], first["sender"], first["receiver"]) == \
        ("DE", "Some%20Field", "FLR0A0B0C", "Rxalpha")
    assert second["ts"] is None and second["country"] is None and second["status"] == 404
