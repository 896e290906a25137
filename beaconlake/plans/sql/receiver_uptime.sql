-- Uptime relative to the day's best station.
WITH d AS (
  SELECT time_bucket(INTERVAL '1 day', ts) AS ts, src_call, count(DISTINCT time_bucket(INTERVAL '5 minutes', ts)) AS buckets_5m
  FROM statuses
  WHERE dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN'))
  GROUP BY ALL
)
SELECT ts, src_call, buckets_5m, buckets_5m / max(buckets_5m) OVER (PARTITION BY ts) AS online FROM d
