"""Upload intake against a plain loop over the uploads in order; hand-made uploads are made up for the tests."""

import datetime as dt
import random
import re
from collections import defaultdict
from statistics import median

import pytest
from beaconlake.plans import jobs
from beaconlake.session import scratch_dir
from beaconlake.sources.uploads import accepted_measurements, judge_uploads, spectrum_report

T = dt.datetime(2026, 6, 10, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
SCHEMA = "upload_id long, ts timestamp, kind string, ip_address string, file_name string, content binary"
NAMES = {"measurement": re.compile(r"([A-Za-z][A-Za-z0-9]{2,8})_g([0-9]+\.?[0-9]*|\.[0-9]+)_([0-9]+)sec\.csv"),
         "screenshot": re.compile(r"([A-Za-z][A-Za-z0-9]{2,8})_([0-9]+\.[0-9]+)MHz_[0-9]+\.[0-9]+Msps_([0-9]+)sec\.(?:jpg|png)")}


def judged_one_by_one(uploads, known):
    by_ip, by_receiver, out = defaultdict(list), defaultdict(list), {}
    for u in sorted(uploads, key=lambda u: (u[1], u[0])):
        upload_id, ts, kind, ip, name, content = u
        m = NAMES[kind].fullmatch(name or "")
        recent = lambda times: sum(t >= ts - DAY for t in times)
        verdict = ("MISSING FILE" if not name or content is None else "INVALID NAME" if not m
                   else "IP LIMIT" if recent(by_ip[ip]) >= 10 else "RECEIVER LIMIT" if recent(by_receiver[m[1]]) >= 5
                   else "UNKNOWN RECEIVER" if m[1] not in known else "OK")
        if verdict == "OK" and kind == "measurement":
            by_ip[ip].append(ts)
            by_receiver[m[1]].append(ts)
        gain = m and (float(m[2]) if kind == "measurement" else 0.0)
        out[upload_id] = (verdict, m and m[1], m and int(m[3]), gain)
    return out


def _got(rows):
    seconds = lambda t: t and int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    return {r.upload_id: (r.verdict, r.receiver, seconds(r.ts_event), r.gain) for r in rows}


def test_verdicts_that_depend_on_one_another(spark):
    choose = random.Random(4)
    rows = []
    for i in range(3000):  # a flood over eight days; times repeat and lie exactly a day apart
        name = choose.choice([f"Rx{choose.randint(0, 12)}a_g{choose.choice(['1', '7.', '.5', '4.25'])}_178000000{i % 10}sec.csv"] * 12
                             + ["Rx1a_g._1sec.csv", "Rx1a_g1_1sec.csv\n", "rx_1.csv", "", None, "Nobody_g1_1sec.csv"])
        rows.append((i * 7 % 3001, T + dt.timedelta(minutes=5 * int(choose.random()**2 * 2304)), "measurement",
                     f"10.0.0.{int(choose.random()**2 * 9)}", name, None if i % 50 == 0 else b"x"))
    for i in range(300):
        rows.append((5000 + i, T + dt.timedelta(minutes=40 * i), "screenshot", f"10.0.0.{i % 9}", f"Rx{i % 12}a_868.3MHz_2.4Msps_17sec.png", b"x"))
    known = {f"Rx{i}a" for i in range(12)}
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    receivers = spark.createDataFrame([(k,) for k in sorted(known) * 2], "src_call string")
    expected = judged_one_by_one(rows, known)
    assert _got(judge_uploads(frame, receivers).collect()) == expected
    assert len({v[0] for v in expected.values()}) == 6
    # Judging the second half later, with the measurements accepted so far, changes nothing.
    cut = T + dt.timedelta(days=3)
    first = judge_uploads(frame.where(frame.ts < cut), receivers).where("verdict = 'OK' and kind = 'measurement'")
    first = first.join(frame.select("upload_id", "ip_address"), "upload_id")
    late = _got(judge_uploads(frame.where(frame.ts >= cut), receivers, first).collect())
    assert late == {i: expected[i] for i in late}


def test_no_uploads(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert judge_uploads(none, spark.createDataFrame([], "src_call string")).count() == 0
    assert accepted_measurements(none.selectExpr("*", "file_name as receiver")).count() == 0


@pytest.fixture(scope="module")
def intake(spark, sf001):
    store = scratch_dir(spark, "uploads")
    return store, jobs.upload_intake(spark, sf001, store).collect()


def test_spectrum_report(spark, intake):
    _, rows = intake
    own, network, used = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in rows:
        for f, p in zip(r.frequencies or [], r.powers or []):
            if f is not None and p is not None:
                own[r.receiver, r.gain, f].append(p)
                used[r.receiver, r.gain, f].add(r.upload_id)
    for (_, gain, f), powers in own.items():
        network[gain, f].append(median(powers))
    expected = {(*k, len(used[k]), median(v), max(v), median(network[k[1:]])) for k, v in own.items()}
    got = spectrum_report(spark.createDataFrame(rows, "upload_id long, verdict string, receiver string, ts_event timestamp, "
                                                      "gain double, frequencies array<double>, powers array<double>"))
    rounded = lambda rows: {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows}
    assert rounded(got.collect()) == rounded(expected) and len(expected) > 0
