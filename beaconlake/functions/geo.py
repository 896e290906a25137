"""Geometry on ``struct<lon, lat>`` points, as JVM-side expressions.

Positions are WGS 84 degrees. "Planar" measures work in raw degrees (the
nearest-airport metric); great-circle distances use a sphere of radius
``EARTH_RADIUS_M``. The ``*_sql`` builders return SQL text over the given
column expressions, so a whole formula reaches the JVM as one expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.77
FEET_TO_METRES = 0.3048


def great_circle_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Haversine distance in metres."""
    return (f"(2 * {EARTH_RADIUS_M} * asin(sqrt(least(1D, pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)))))")


def planar_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Euclidean distance in degrees, the metric of the nearest-airport search."""
    return f"sqrt(pow(({lon2}) - ({lon1}), 2) + pow(({lat2}) - ({lat1}), 2))"


def azimuth_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Degrees clockwise from north, from point 1 to point 2, in [0, 360); NULL for equal points."""
    dx, dy = f"(({lon2}) - ({lon1}))", f"(({lat2}) - ({lat1}))"
    return f"CASE WHEN {dx} = 0 AND {dy} = 0 THEN NULL ELSE pmod(degrees(atan2({dx}, {dy})), 360D) END"


def great_circle_m(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    return F.expr(great_circle_sql(lon1, lat1, lon2, lat2))


def planar_distance(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    return F.expr(planar_sql(lon1, lat1, lon2, lat2))


def planar_azimuth(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    return F.expr(azimuth_sql(lon1, lat1, lon2, lat2))
