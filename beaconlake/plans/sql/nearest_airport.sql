-- Nearest airport (planar degrees, brute force) of each distinct station position.
WITH wp AS (
  SELECT DISTINCT name, code, country, lat, lon, elev, style, rwdir, rwlen, rwwidth, freq, description FROM waypoints
  WHERE NOT (name = 'name' AND code = 'code')
    AND NOT (name = '' AND code = '' AND country = '' AND lat = '' AND lon = '' AND elev = '' AND style = ''
             AND rwdir = '' AND rwlen = '' AND rwwidth = '' AND freq = '' AND description = '')
), ap AS (
  SELECT name, code, country AS iso2,
         (CASE WHEN substr(lon, 10, 1) = 'W' THEN -1 ELSE 1 END)
           * (TRY_CAST(substr(lon, 1, 3) AS DOUBLE) + TRY_CAST(substr(lon, 4, 6) AS DOUBLE) / 60.0) AS a_lon,
         (CASE WHEN substr(lat, 9, 1) = 'S' THEN -1 ELSE 1 END)
           * (TRY_CAST(substr(lat, 1, 2) AS DOUBLE) + TRY_CAST(substr(lat, 3, 6) AS DOUBLE) / 60.0) AS a_lat,
         TRY_CAST(substr(elev, 1, length(elev) - 1) AS DOUBLE) AS a_alt
  FROM wp
), pts AS (
  SELECT DISTINCT location.lon AS lon, location.lat AS lat FROM positions
  WHERE dst_call = 'OGNSDR' AND location.lon IS NOT NULL AND location.lat IS NOT NULL
), best AS (
  SELECT lon, lat, arg_min((name, code, iso2, a_lon, a_lat, a_alt),
                           (sqrt(pow(a_lon - lon, 2) + pow(a_lat - lat, 2)), name COLLATE "C", code COLLATE "C")) AS b
  FROM pts, ap WHERE a_lon IS NOT NULL AND a_lat IS NOT NULL GROUP BY lon, lat
)
SELECT lon, lat, b[1] AS airport_name, b[2] AS airport_code, b[3] AS airport_iso2, b[6] AS airport_altitude,
       2 * 6371008.77 * asin(sqrt(least(1, pow(sin(radians(b[5] - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(b[5])) * pow(sin(radians(b[4] - lon) / 2), 2)))) AS distance,
       CASE WHEN b[4] = lon AND b[5] = lat THEN NULL
            ELSE ((degrees(atan2(b[4] - lon, b[5] - lat)) % 360) + 360) % 360 END AS azimuth
FROM best
