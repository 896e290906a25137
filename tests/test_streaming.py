"""Streaming jobs over ordered micro-batches give the batch results; jobs rerun without change."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beaconlake.operators import flights, rollups
from beaconlake.plans import batch, jobs
from beaconlake.sources import loaders, messages
from beaconlake.sources.tables import Tables
from beaconlake.streaming import buckets
from beaconlake.streaming import logbook as stream_logbook
from beaconlake.streaming import rollups as stream_rollups
from tests.compare import assert_same_rows, spark_rows
from tests.rows import at, positions, statuses


def _split(src: str, dst: str, parts: int) -> str:
    table = pq.read_table(src)
    os.makedirs(dst)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"part-{i:03d}.parquet"))
    return dst


@pytest.fixture(scope="module")
def split(tmp_path_factory, sf0001):
    root = tmp_path_factory.mktemp("split")
    return {k: _split(os.path.join(sf0001, f"{k}.parquet"), str(root / k), 4) for k in ("positions", "statuses")}


def _same(a, b):
    cols = b.columns
    assert a.select(cols).exceptAll(b).count() == 0
    assert b.exceptAll(a.select(cols)).count() == 0


def test_stream_rollup_equals_batch(spark, split, sf0001, tmp_path):
    stream_rollups.stream_rollups(spark, split["positions"], str(tmp_path / "s"), str(tmp_path / "c"), 1,
                                  names=["positions_5m", "positions_sender_1d"])
    pos = Tables(spark, sf0001).positions
    got = stream_rollups.stored_rollup(spark, str(tmp_path / "s"), "positions_5m")
    _same(got, rollups.positions_5m(pos))
    daily = stream_rollups.stored_rollup(spark, str(tmp_path / "s"), "positions_sender_1d")
    _same(daily, rollups.positions_sender_1d(rollups.positions_5m(pos)))


def test_stream_logbook_covers_batch_detection(spark, split, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    got = {(r[0], r[1]): r[2] for r in stream_logbook.stream_logbook(
        spark, split["positions"], loaders.load_airports(t.waypoints), str(tmp_path / "s"), str(tmp_path / "c"),
        1).collect()}
    want = {(r[0], r[1]): r[2] for r in flights.detect_takeoffs(t.positions)
            .select("src_call", "receiver_ts", "event").collect()}
    assert all(k in got and got[k] >= v for k, v in want.items())


def test_ingest_restart_neither_loses_nor_duplicates(spark, split, tmp_path):
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    messages.ingest(spark, split["statuses"], "statuses", store, ckpt, max_files_per_trigger=2)
    messages.ingest(spark, split["statuses"], "statuses", store, ckpt, max_files_per_trigger=2)
    stored = messages.stored_messages(spark, store, "statuses")
    source = messages.read_messages(spark, split["statuses"], "statuses")
    valid, _ = messages.split_valid(source, "statuses")
    _same(stored.select(*valid.columns), valid)


STREAMED = {"positions": (buckets.POSITION_BUCKETS, buckets.reception_rollups), "statuses": (buckets.STATUS_BUCKETS, buckets.status_rollups)}


@pytest.mark.parametrize("kind", STREAMED)
def test_merged_buckets_equal_the_batch_rollups_in_any_order_and_after_a_restart(spark, data_root, tmp_path, kind):
    """Rows come shuffled over several triggers and two runs, so every bucket is merged many times."""
    states, read = STREAMED[kind]
    source, store = str(tmp_path / "in"), str(tmp_path / "store")
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{kind}.parquet")).withColumn("half", F.expr("pmod(hash(ts), 2)"))
    for half in (0, 1):
        rows.where(f"half = {half}").drop("half").repartition(3, "ts").write.mode("append").parquet(source)
        buckets.stream_buckets(spark, source, kind, states, store, str(tmp_path / "checkpoint"), max_files_per_trigger=2)
    for name, kept in read(rows, store).items():
        batch_rows = getattr(batch, name)(spark, os.path.join(data_root, "sf0.001"))
        got = kept.select(*batch_rows.columns)
        assert_same_rows(spark_rows(got), spark_rows(batch_rows), context=name)
