"""Station change logs on hand-built rows."""
from tests.rows import at, positions, statuses


def test_identity_keeps_last_null_and_missing_original_address(spark):
    from beaconlake.operators import rollups, snapshots
    from tests.rows import fix

    rows = [fix("FLR0D1D1D", 10, 40, 10.0, 48.0, address=1, address_type=2, software_version=7.4,
                hardware_version=3),
            fix("FLR0D1D1D", 20, 40, 10.0, 48.0, address=1, address_type=None, software_version=None,
                hardware_version=9)]
    pos = positions(spark, rows)
    i15 = rollups.sender_identity_15m(pos).collect()[0]
    # The last row's NULL address type is kept; versions come from the last row with a software version.
    assert i15["address_type"] is None and i15["software_version"] == 7.4 and i15["hardware_version"] == 3
    snap = snapshots.senders(rollups.sender_identity_1d(rollups.sender_identity_15m(pos))).collect()[0]
    # The snapshot skips only groups whose value is NULL; with one such group the field stays NULL.
    # No original address gives NULL, not an empty list.
    assert snap["address_type"] is None and snap["original_addresses"] is None and snap["messages"] == 2
