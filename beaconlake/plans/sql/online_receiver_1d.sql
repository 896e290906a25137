-- Daily station online measure.
SELECT time_bucket(INTERVAL '1 day', ts) AS ts, src_call, count(*) AS messages,
       count(DISTINCT time_bucket(INTERVAL '5 minutes', ts)) AS buckets_5m,
       avg(epoch_us(ts) - epoch_us(receiver_ts)) / 1e6 AS latency
FROM statuses
WHERE dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN'))
GROUP BY ALL
