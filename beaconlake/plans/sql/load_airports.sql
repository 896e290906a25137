-- Airports from merged waypoint rows.
WITH w AS (
  SELECT DISTINCT name, code, country, lat, lon, elev, style, rwdir, rwlen, rwwidth, freq, description FROM waypoints
  WHERE NOT (name = 'name' AND code = 'code')
    AND NOT (name = '' AND code = '' AND country = '' AND lat = '' AND lon = '' AND elev = '' AND style = ''
             AND rwdir = '' AND rwlen = '' AND rwwidth = '' AND freq = '' AND description = '')
)
SELECT name, code, country AS iso2,
       (CASE WHEN substr(lon, 10, 1) = 'W' THEN -1 ELSE 1 END)
         * (TRY_CAST(substr(lon, 1, 3) AS DOUBLE) + TRY_CAST(substr(lon, 4, 6) AS DOUBLE) / 60.0) AS lon,
       (CASE WHEN substr(lat, 9, 1) = 'S' THEN -1 ELSE 1 END)
         * (TRY_CAST(substr(lat, 1, 2) AS DOUBLE) + TRY_CAST(substr(lat, 3, 6) AS DOUBLE) / 60.0) AS lat,
       TRY_CAST(substr(elev, 1, length(elev) - 1) AS DOUBLE) AS altitude, TRY_CAST(style AS SMALLINT) AS style
FROM w
