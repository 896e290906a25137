"""Repair of stored rollups after late rows."""

from beaconlake.operators import backfill
from beaconlake.plans import jobs
from beaconlake.session import scratch_dir
from tests.rows import fix, positions


def test_late_row_in_an_empty_store(spark):
    store = scratch_dir(spark, "rollups")
    # Made-up fixes: one on time, two that arrive two days late in a bucket of their own.
    rows = positions(spark, [fix("FLR0A0A01", 0, 60, 9.0, 47.0, address=1, plausibility=0)] +
                     [fix("FLR0A0A01", 60, 60, 9.0, 47.0, lag=172_800, address=1, plausibility=0)] * 2)
    late = rows.where("ts > receiver_ts + interval 1 hour")
    jobs.store_rollups(rows.exceptAll(late), store)
    jobs.log_late_rows(late, store)
    got = {(r.rollup, r.rows_before, r.rows_after, r.messages_before, r.messages_after) for r in jobs.repair_rollups(rows, store).collect()}
    assert got == {(name, 0, 1, 0, 2) for name in backfill.REPAIRABLE if name != "positions_receiver_1d"}
