-- Star-pair altitude confirmations against each fix's anchor receiver.
WITH p AS (
  SELECT src_call, receiver_ts, receiver, altitude, location.lon AS lon, location.lat AS lat FROM positions
  WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND COALESCE(error, 0) = 0
    AND altitude IS NOT NULL AND location IS NOT NULL AND receiver_ts IS NOT NULL
), a AS (
  SELECT *, first_value(receiver) OVER o AS r2, first_value(altitude) OVER o AS a2, first_value(lon) OVER o AS x2,
         first_value(lat) OVER o AS y2
  FROM p WINDOW o AS (PARTITION BY src_call, receiver_ts ORDER BY receiver COLLATE "C", altitude, lon, lat)
)
SELECT CAST(receiver_ts AS DATE) AS ts, receiver AS receiver1, r2 AS receiver2, CAST(a2 - altitude AS DOUBLE) AS altitude_delta,
       count(*) AS messages
FROM a WHERE receiver <> r2 AND lon = x2 AND lat = y2
GROUP BY ALL
