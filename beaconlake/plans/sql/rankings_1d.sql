-- Best record per (day, receiver) with uptime and disqualification.
WITH records AS (
  WITH g AS (
    SELECT time_bucket(INTERVAL '5 minutes', ts) AS b5, src_call, dst_call, receiver, original_address, plausibility,
           min(ts) AS ts_first, max(ts) AS ts_last, min(distance) AS distance_min, max(distance) AS distance_max,
           min(altitude) AS altitude_min, max(altitude) AS altitude_max,
           min(normalized_quality) AS normalized_quality_min, max(normalized_quality) AS normalized_quality_max
    FROM positions
    WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND address IS NOT NULL
    GROUP BY ALL
  ), r AS (
    SELECT *, time_bucket(INTERVAL '1 day', b5) AS ts,
           row_number() OVER (PARTITION BY time_bucket(INTERVAL '1 day', b5), src_call, receiver
                              ORDER BY distance_max DESC, b5, ts_first) AS rn
    FROM g
    WHERE plausibility = 0 AND distance_max IS NOT NULL AND altitude_max IS NOT NULL AND normalized_quality_max IS NOT NULL
  )
  SELECT ts, src_call, receiver, ts_first, ts_last, distance_min, distance_max, altitude_min, altitude_max,
         normalized_quality_min, normalized_quality_max
  FROM r WHERE rn = 1
), uptime AS (
  WITH d AS (
    SELECT time_bucket(INTERVAL '1 day', ts) AS ts, src_call, count(DISTINCT time_bucket(INTERVAL '5 minutes', ts)) AS buckets_5m
    FROM statuses
    WHERE dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN'))
    GROUP BY ALL
  )
  SELECT ts, src_call, buckets_5m, buckets_5m / max(buckets_5m) OVER (PARTITION BY ts) AS online FROM d
), pos_events AS (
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
), best AS (
  SELECT *, row_number() OVER (PARTITION BY ts, receiver ORDER BY distance_max DESC, src_call COLLATE "C") AS rn,
         min(distance_min) OVER (PARTITION BY ts, receiver) AS group_min
  FROM records
), moved AS (
  SELECT time_bucket(INTERVAL '1 day', ts) AS ts, src_call AS receiver, bool_or((event & 2) <> 0) AS moved
  FROM pos_events GROUP BY ALL
)
SELECT b.ts, b.receiver, b.src_call, b.ts_first, b.ts_last, b.distance_min, b.distance_max, b.altitude_min,
       b.altitude_max, b.normalized_quality_min, b.normalized_quality_max, u.online,
       COALESCE(b.group_min > 200000 OR COALESCE(m.moved, false) OR u.online IS NULL, false) AS is_disqualified
FROM best b
LEFT JOIN moved m ON m.ts = b.ts AND m.receiver = b.receiver
LEFT JOIN uptime u ON u.ts = b.ts AND u.src_call = b.receiver
WHERE b.rn = 1
