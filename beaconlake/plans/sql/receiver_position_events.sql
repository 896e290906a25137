-- Station position log: first position and every altitude or location change.
WITH s AS (
  SELECT DISTINCT src_call, ts, altitude, location.lon AS lon, location.lat AS lat FROM positions
  WHERE (dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN')))
    AND altitude IS NOT NULL AND location IS NOT NULL
), m AS (
  SELECT *, lag(altitude) OVER o AS a_p, lag(lon) OVER o AS x_p, lag(lat) OVER o AS y_p, row_number() OVER o AS rn
  FROM s WINDOW o AS (PARTITION BY src_call ORDER BY ts, altitude, lon, lat)
), e AS (
  SELECT *, CASE WHEN rn = 1 THEN 0 ELSE (CASE WHEN a_p <> altitude THEN 1 ELSE 0 END)
    + (CASE WHEN x_p <> lon OR y_p <> lat THEN 2 ELSE 0 END) END AS event FROM m
)
SELECT src_call, ts, altitude, lon, lat, CAST(event AS SMALLINT) AS event FROM e WHERE rn = 1 OR event <> 0
