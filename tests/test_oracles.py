"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from beaconlake.plans import batch, jobs, oracle, streams
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

NAMES = sorted(oracle.all_sql())


FOLDERS = ["sf0.01", "odd"]


def query(name):
    """The query function of a name: a batch query, a stream run or a job run."""
    for module, attr in ((batch, name), (streams, name), (jobs, f"{name}_job")):
        if hasattr(module, attr):
            return getattr(module, attr)
    raise KeyError(name)

# The odd tables repeat keys with differing values at the same time; for these queries a tie on the
# ordering time may resolve to either row, so they are compared on the regular tables only.
TIE_SENSITIVE = {"best_reception", "positions_5m", "sender_identity_15m", "sender_identity_1d", "statuses_15m",
                 "sender_config_events", "stream_change_events"}


@pytest.fixture(scope="module")
def cons(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, cons, folder, name):
    if folder == "odd" and name in TIE_SENSITIVE:
        pytest.skip("ties on the ordering time may resolve to either row")
    df = query(name)(spark, os.path.join(data_root, folder))
    got = spark_rows(df)
    want = duck_rows(cons[folder], oracle.sql(name), df.columns)
    if folder != "odd":
        assert got, f"{name} returned no rows"
    assert_same_rows(got, want, context=f"{name} on {folder}")
