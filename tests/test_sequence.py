"""The chunked ordered helpers equal one window over each whole key, for any chunk width."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from beaconlake.operators.sequence import carry_forward, neighbours, running_index
from tests.rows import T0, naive


def _rows(spark, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for key in ["hot", "a", "b"]:
        n = 400 if key == "hot" else 25
        t = 0.0
        for i in range(n):
            t += rnd.choice([0.5, 3, 40, 900, 5000])
            rows.append((key, T0.timestamp() + t, rnd.choice([None, rnd.randint(0, 5)])))
    df = spark.createDataFrame(rows, "k string, t double, v int")
    return df.select("k", F.timestamp_seconds("t").alias("ts"), "v")


def test_neighbours_match_plain_window(spark):
    df = _rows(spark)
    w = Window.partitionBy("k").orderBy("ts")
    want = {(r["k"], r["ts"]): (r["a"], r["b"], r["c"]) for r in df.select(
        "k", "ts", F.lag("v", 2).over(w).alias("a"), F.lag("v").over(w).alias("b"), F.lead("v").over(w).alias("c"))
        .collect()}
    for width in (1, 60, 3600, 10 ** 9):
        got = neighbours(df, ["k"], ["ts"], ["v"], lags=2, leads=1, chunk_seconds=width)
        got = {(r["k"], r["ts"]): (r["_p2"] and r["_p2"]["v"], r["_p1"] and r["_p1"]["v"], r["_n1"] and r["_n1"]["v"])
               for r in got.collect()}
        assert got == want, width


def test_neighbours_presence_matches(spark):
    df = _rows(spark, seed=3)
    for width in (1, 100):
        got = neighbours(df, ["k"], ["ts"], ["v"], lags=1, leads=2, chunk_seconds=width)
        w = Window.partitionBy("k").orderBy("ts")
        want = df.select("k", "ts", F.lag("ts").over(w).alias("p"), F.lead("ts", 2).over(w).alias("n"))
        pairs = {(r["k"], r["ts"]): (r["p"], r["n"]) for r in want.collect()}
        for r in got.collect():
            assert ((r["_p1"] is not None), (r["_n2"] is not None)) == \
                   ((pairs[(r["k"], r["ts"])][0] is not None), (pairs[(r["k"], r["ts"])][1] is not None))


def test_carry_forward_and_index(spark):
    df = _rows(spark, seed=11)
    w = Window.partitionBy("k").orderBy("ts")
    fill = F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    want = {(r["k"], r["ts"]): (r["f"], r["i"]) for r in
            df.select("k", "ts", fill.alias("f"), F.row_number().over(w).alias("i")).collect()}
    for width in (1, 77, 10 ** 9):
        got = running_index(carry_forward(df, ["k"], ["ts"], F.col("v"), "f", width), ["k"], ["ts"], "i", width)
        assert {(r["k"], r["ts"]): (r["f"], r["i"]) for r in got.collect()} == want, width
    assert naive(T0).year == 2026


def test_ordered_positions_match_row_number(spark):
    rows = [(g, p, f"v{i:04d}") for i in range(300) for g, p in [("a", None), ("b", "x"), ("b", "y")] if i % 7 != 3]
    df = spark.createDataFrame(rows, "g string, p string, v string")
    from beaconlake.operators.sequence import ordered_positions

    got = {(r["g"], r["p"], r["v"]): r["pos"] for r in ordered_positions(df, ["g", "p"], F.col("v"), "pos", 5).collect()}
    w = Window.partitionBy("g", "p").orderBy("v")
    want = {(r["g"], r["p"], r["v"]): r["pos"] for r in df.withColumn("pos", F.row_number().over(w)).collect()}
    assert got == want


def test_neighbours_within_reach_match_for_near_rows(spark):
    from beaconlake.operators.sequence import neighbours_within

    df = _rows(spark, seed=5)
    full = {(r["k"], r["ts"]): r for r in neighbours(df, ["k"], ["ts"], ["ts", "v"], 2, 2, 10 ** 9).collect()}
    for width in (7, 600):
        got = neighbours_within(df, ["k"], ["ts"], ["ts", "v"], reach_seconds=60, chunk_seconds=width).collect()
        assert len(got) == len(full)
        for r in got:
            ref = full[(r["k"], r["ts"])]
            for c in ("_p1", "_p2", "_n1", "_n2"):
                near = ref[c] is not None and abs((ref[c]["ts"] - r["ts"]).total_seconds()) <= 60
                chain = all(ref[x] is not None and abs((ref[x]["ts"] - r["ts"]).total_seconds()) <= 60
                            for x in ({"_p2": ["_p1"], "_n2": ["_n1"]}.get(c, [])))
                if near and chain:
                    assert r[c] == ref[c], (c, r["ts"])


def test_ordered_positions_hold_over_many_tasks(spark):
    from pyspark.sql import functions as F

    from beaconlake.operators.sequence import ordered_positions

    n = 400_000
    df = spark.range(0, n, 1, 7).select((F.col("id") * 7919 % n).alias("v"))
    got = ordered_positions(df.withColumn("g", F.when(F.col("v") % 3 > 0, F.lit("x"))), ["g"], F.col("v"), "pos", 9)
    expected = F.when(F.col("g").isNull(), F.floor(F.col("v") / 3) + 1).otherwise(
        F.floor(F.col("v") / 3) * 2 + F.col("v") % 3)
    assert got.count() == n
    assert got.where(F.col("pos") != expected).count() == 0
