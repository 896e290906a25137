"""Folding the batches of a stream store: same rows, fewer folders to read, safe to interrupt."""

import os

import pytest

from beaconlake.streaming.store import fold_batches, latest_per_key, read_batches, write_batch


def _add(spark, path, batch):
    """Each batch renews one of five keys, one of them NULL, and brings a key of its own."""
    rows = [((None, 1, 2, 3, 4)[batch % 5], f"v{batch}", "2024-05-01"), (100 + batch, "own", "2024-05-02")]
    write_batch(spark.createDataFrame(rows, "k int, v string, day string").selectExpr("k", "v", "date(day) as day"), path, batch, ["day"])


def _now(spark, path, before=None):
    return sorted(map(tuple, latest_per_key(read_batches(spark, path, before), ["k"]).collect()), key=str)


def test_folded_batches_give_the_same_rows(spark, tmp_path):
    path, plain = str(tmp_path / "store"), str(tmp_path / "plain")
    for batch in range(12):
        _add(spark, path, batch)
        _add(spark, plain, batch)
        assert fold_batches(spark, path, ["k"], ["day"], after=3) == (batch in (4, 8))
        assert _now(spark, path) == _now(spark, plain)
    batches = {f.split("batch=")[1].split("/")[0] for f in read_batches(spark, path).inputFiles() if "batch=" in f}
    assert batches == {"8", "9", "10", "11"}  # all earlier ones are read from the fold
    # A restarted stream writes its last batch again and must not see it.
    assert _now(spark, path, before=11) == _now(spark, plain, before=11)
    with pytest.raises(ValueError, match="folded already"):
        read_batches(spark, path, before=3)


def test_an_interrupted_fold_is_ignored(spark, tmp_path):
    path = str(tmp_path / "store")
    for batch in range(5):
        _add(spark, path, batch)
    before = _now(spark, path)
    os.makedirs(f"{path}-folded/3-unfinished/day=2024-05-01")
    assert _now(spark, path) == before
    assert fold_batches(spark, path, ["k"], ["day"], after=2)
    assert _now(spark, path) == before
