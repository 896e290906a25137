-- Each sender's distinct fixes numbered in event-time order.
WITH d AS (
  SELECT DISTINCT src_call, receiver_ts, location.lon AS lon, location.lat AS lat, altitude FROM positions
  WHERE dst_call IN ('OGFLR', 'OGFLR6', 'OGFLR7', 'OGNFNT', 'OGNTRK') AND receiver_ts IS NOT NULL AND location IS NOT NULL
)
SELECT src_call, row_number() OVER (PARTITION BY src_call ORDER BY receiver_ts, lon NULLS FIRST, lat NULLS FIRST,
                                    altitude NULLS FIRST) AS seq, receiver_ts, lon, lat, altitude
FROM d
