"""Ground heights from terrain files, one square grid of metres per one-degree cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A file is named after the south-west corner of its cell.
FILE_NAME = r"^[NS]\d{2}[EW]\d{3}\.hgt$"
VOID = -32768
_SIDE = "CAST(round(sqrt(octet_length(content) / 2)) AS INT)"
_VALID = f"coalesce(name RLIKE '{FILE_NAME}' AND {_SIDE} > 1 AND 2 * {_SIDE} * {_SIDE} = octet_length(content), false)".replace("\\", "\\\\")


def rejected_files(terrain: DataFrame) -> DataFrame:
    """Names of terrain files (``name``, ``content``) with another name or shape."""
    return terrain.where(f"NOT {_VALID}").select("name")


def ground_heights(points: DataFrame, terrain: DataFrame) -> DataFrame:
    """(lon, lat, ground) of the distinct ``points``: metres at the nearest grid point, where the files know it.

    A grid holds big-endian 16-bit numbers and spans its cell from edge to edge, north row first. Files are cut
    into rows before the join, so a point meets a few kilobytes, not a whole file; each file may have its own
    resolution.
    """
    files = terrain.where(_VALID).selectExpr("name AS file", f"{_SIDE} AS side", "content")
    rows = files.selectExpr("file", "side", "content", "explode(sequence(0, side - 1)) AS row").selectExpr(
        "file", "row", "substring(content, row * side * 2 + 1, side * 2) AS heights")
    corner = ("concat(if(lat < 0, 'S', 'N'), lpad(CAST(abs(floor(lat)) AS STRING), 2, '0'), "
              "if(lon < 0, 'W', 'E'), lpad(CAST(abs(floor(lon)) AS STRING), 3, '0'), '.hgt') AS file")
    placed = points.where("lon IS NOT NULL AND lat IS NOT NULL").select("lon", "lat").distinct().selectExpr("lon", "lat", corner)
    # There is at most one file for each one-degree cell of the globe, so their sizes are a small table.
    placed = placed.join(F.broadcast(files.select("file", "side")), "file").selectExpr(
        "lon", "lat", "file", "CAST(round((floor(lat) + 1 - lat) * (side - 1)) AS INT) AS row",
        "CAST(round((lon - floor(lon)) * (side - 1)) AS INT) AS column")
    value = "CAST(conv(hex(substring(heights, column * 2 + 1, 2)), 16, 10) AS INT)"
    return (placed.join(rows, ["file", "row"]).selectExpr("lon", "lat", f"{value} AS v")
            .selectExpr("lon", "lat", "if(v >= 32768, v - 65536, v) AS ground").where(f"ground <> {VOID}"))


def fill_elevation(positions: DataFrame, terrain: DataFrame, lo=None, hi=None) -> DataFrame:
    """Fills NULL ``elevation`` of positions that have a location with the ground height there, if it is known.

    ``lo``/``hi`` bound ``ts``. Rows that need no height bypass the join.
    """
    need = F.expr("elevation IS NULL AND location.lon IS NOT NULL AND location.lat IS NOT NULL")
    if lo is not None:
        need = need & (F.col("ts") >= F.lit(lo))
    if hi is not None:
        need = need & (F.col("ts") <= F.lit(hi))
    need = F.coalesce(need, F.lit(False))
    todo = positions.where(need).withColumn("_lon", F.col("location.lon")).withColumn("_lat", F.col("location.lat"))
    heights = ground_heights(todo.selectExpr("_lon AS lon", "_lat AS lat"), terrain).selectExpr("lon AS _lon", "lat AS _lat", "ground AS _ground")
    filled = todo.join(heights, ["_lon", "_lat"], "left").withColumn("elevation", F.col("_ground")).select(*positions.columns)
    return filled.unionByName(positions.where(~need))
