"""Message classes.

The network mixes aircraft fixes, receiver beacons and legacy APRS traffic in
one stream; these predicates name the classes the rollups select. The sets
differ slightly between rollups on purpose, so each is kept separate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Protocol tags of aircraft senders, of the extended sender set, and of stations.
SENDER_PROTOCOLS = ["OGFLR", "OGNFNT", "OGNTRK"]
SENDER_PLUS_PROTOCOLS = ["OGFLR", "OGNFNT", "OGNTRK", "OGFLR6", "OGFLR7"]
STATION_X_PROTOCOLS = ["OGNSDR", "OGNSXR"]
# Call-sign prefix of senders with random, per-flight call signs.
RANDOM_PREFIX = "RND"
# Prefix of the upstream servers that relay a station's own beacons.
SERVER_PREFIX = "GLIDERN"


def _in(col: str, values: list[str]) -> str:
    return f"{col} IN ({', '.join(repr(v) for v in values)})"


STABLE_SQL = f"NOT startswith(src_call, '{RANDOM_PREFIX}')"
SENDER_SQL = _in("dst_call", SENDER_PROTOCOLS)
SENDER_PLUS_SQL = _in("dst_call", SENDER_PLUS_PROTOCOLS)
VIA_SERVER_SQL = f"startswith(receiver, '{SERVER_PREFIX}')"
STATION_SQL = f"(dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND {VIA_SERVER_SQL}))"
STATION_X_SQL = _in("dst_call", STATION_X_PROTOCOLS)
LEGACY_SENDER_SQL = f"(dst_call = 'APRS' AND NOT {VIA_SERVER_SQL})"
TRACKED_SENDER_SQL = f"({STABLE_SQL} AND {SENDER_SQL} AND address IS NOT NULL)"


def stable() -> Column:
    """Call sign is stable (not a random per-flight one)."""
    return F.expr(STABLE_SQL)


def sender() -> Column:
    return F.expr(SENDER_SQL)


def sender_plus() -> Column:
    return F.expr(SENDER_PLUS_SQL)


def via_server() -> Column:
    return F.expr(VIA_SERVER_SQL)


def station() -> Column:
    """A receiver's own beacon: OGNSDR, or APRS relayed by an upstream server."""
    return F.expr(STATION_SQL)


def station_x() -> Column:
    return F.expr(STATION_X_SQL)


def legacy_sender() -> Column:
    return F.expr(LEGACY_SENDER_SQL)


def tracked_sender() -> Column:
    """Stable sender fix with a device address: the input of the sender rollups."""
    return F.expr(TRACKED_SENDER_SQL)
