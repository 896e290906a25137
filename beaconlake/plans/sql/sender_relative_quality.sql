-- Sender quality relative to each receiver's spread of record qualities.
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
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ts, receiver ORDER BY normalized_quality_max) AS k,
         count(*) OVER (PARTITION BY ts, receiver) AS n
  FROM records
), g AS (
  SELECT ts, receiver, min(normalized_quality_max) AS lo, max(normalized_quality_max) AS hi, max(n) AS n,
         max(CASE WHEN k = (n + 9) // 10 THEN normalized_quality_max END) AS d1
  FROM r GROUP BY ALL HAVING min(normalized_quality_max) <> max(normalized_quality_max)
)
SELECT records.ts, src_call, avg((normalized_quality_max - lo) / (hi - lo)) AS relative_quality, sum(n) AS buckets_1d,
       count(CASE WHEN normalized_quality_max <= d1 THEN 1 END) AS reports_below_10, count(*) AS reports_total
FROM records JOIN g ON records.ts = g.ts AND records.receiver = g.receiver
GROUP BY records.ts, src_call
