-- Daily status rollup (statuses_receiver_1d).
SELECT time_bucket(INTERVAL '1 day', ts) AS ts, src_call, dst_call, receiver, min(ts) AS ts_first, max(ts) AS ts_last,
       arg_max_null(version, ts) AS version, arg_max_null(platform, ts) AS platform, count(*) AS messages,
       count(DISTINCT time_bucket(INTERVAL '15 minutes', ts)) AS buckets_15m
FROM statuses
WHERE NOT starts_with(src_call, 'RND') AND (dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN')))
GROUP BY ALL
