-- Receiver quality scored against each sender's deciles of record qualities.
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
  SELECT *, row_number() OVER (PARTITION BY ts, src_call ORDER BY normalized_quality_max) AS k,
         count(*) OVER (PARTITION BY ts, src_call) AS n
  FROM records
), g AS (
  SELECT ts, src_call, max(n) AS n, max(CASE WHEN k = (n * 1 + 9) // 10 THEN normalized_quality_max END) AS d1, max(CASE WHEN k = (n * 2 + 9) // 10 THEN normalized_quality_max END) AS d2, max(CASE WHEN k = (n * 3 + 9) // 10 THEN normalized_quality_max END) AS d3, max(CASE WHEN k = (n * 4 + 9) // 10 THEN normalized_quality_max END) AS d4, max(CASE WHEN k = (n * 5 + 9) // 10 THEN normalized_quality_max END) AS d5, max(CASE WHEN k = (n * 6 + 9) // 10 THEN normalized_quality_max END) AS d6, max(CASE WHEN k = (n * 7 + 9) // 10 THEN normalized_quality_max END) AS d7, max(CASE WHEN k = (n * 8 + 9) // 10 THEN normalized_quality_max END) AS d8, max(CASE WHEN k = (n * 9 + 9) // 10 THEN normalized_quality_max END) AS d9
  FROM r GROUP BY ALL
)
SELECT records.ts, receiver, avg(0.1 * (1 + (CASE WHEN d1 <= normalized_quality_max THEN 1 ELSE 0 END) + (CASE WHEN d2 <= normalized_quality_max THEN 1 ELSE 0 END) + (CASE WHEN d3 <= normalized_quality_max THEN 1 ELSE 0 END) + (CASE WHEN d4 <= normalized_quality_max THEN 1 ELSE 0 END) + (CASE WHEN d5 <= normalized_quality_max THEN 1 ELSE 0 END) + (CASE WHEN d6 <= normalized_quality_max THEN 1 ELSE 0 END) + (CASE WHEN d7 <= normalized_quality_max THEN 1 ELSE 0 END) + (CASE WHEN d8 <= normalized_quality_max THEN 1 ELSE 0 END) + (CASE WHEN d9 <= normalized_quality_max THEN 1 ELSE 0 END))) AS relative_quality, sum(n) AS buckets_1d,
       count(CASE WHEN normalized_quality_max < d1 THEN 1 END) AS reports_below_10, count(*) AS reports_total
FROM records JOIN g ON records.ts = g.ts AND records.src_call = g.src_call
GROUP BY records.ts, receiver
