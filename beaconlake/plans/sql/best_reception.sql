-- One copy per sender fix: fewest errors, then lowest receiver, then earliest arrival.
SELECT src_call, receiver_ts, receiver, ts, error, course, speed, altitude, aircraft_type, lon, lat FROM (
  SELECT src_call, receiver_ts, receiver, ts, error, course, speed, altitude, aircraft_type,
         location.lon AS lon, location.lat AS lat,
         row_number() OVER (PARTITION BY src_call, receiver_ts
                            ORDER BY COALESCE(error, 0), receiver COLLATE "C", ts) AS rn
  FROM positions
  WHERE dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND receiver_ts IS NOT NULL
) WHERE rn = 1
