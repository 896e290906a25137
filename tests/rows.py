"""Small hand-built message tables for unit tests."""

from __future__ import annotations

import datetime as dt

from beaconlake.sources.messages import POSITIONS_SCHEMA, STATUSES_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 10, 12, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _frame(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def positions(spark, rows: list[dict]):
    """Position rows; unset fields are NULL, message fields get plain defaults."""
    base = {"dst_call": "OGFLR", "receiver": "Rxalpha", "receiver_time": "120000h", "symbol_table": "/",
            "symbol_code": "'"}
    full = []
    for r in rows:
        row = {**base, **r}
        if "lon" in row:
            row["location"] = (row.pop("lon"), row.pop("lat"))
        full.append(row)
    return _frame(spark, POSITIONS_SCHEMA, full)


def statuses(spark, rows: list[dict]):
    base = {"dst_call": "OGNSDR", "receiver": "GLIDERN1", "receiver_time": "120000h"}
    return _frame(spark, STATUSES_SCHEMA, [{**base, **r} for r in rows])


def fix(call: str, t: float, speed: int | None, lon: float, lat: float, altitude: int = 1900, lag: float = 1.8,
        **extra) -> dict:
    """A sender fix heard ``lag`` seconds after its event time ``t``."""
    return {"ts": at(t + lag), "receiver_ts": at(t), "src_call": call, "speed": speed, "course": 90,
            "altitude": altitude, "aircraft_type": 1, "lon": lon, "lat": lat, **extra}


def naive(t: dt.datetime) -> dt.datetime:
    """A UTC time as Spark returns it to Python in a UTC session (without zone)."""
    return t.astimezone(UTC).replace(tzinfo=None)
