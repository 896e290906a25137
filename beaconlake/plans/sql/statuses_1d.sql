-- Daily status rollup (statuses_1d).
SELECT time_bucket(INTERVAL '1 day', ts) AS ts, src_call, dst_call, receiver, min(time_bucket(INTERVAL '15 minutes', ts)) AS ts_first, max(time_bucket(INTERVAL '15 minutes', ts)) AS ts_last,
       arg_max_null(version, ts) AS version, arg_max_null(platform, ts) AS platform, count(*) AS messages,
       count(DISTINCT time_bucket(INTERVAL '15 minutes', ts)) AS buckets_15m
FROM statuses
WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK', 'OGNSDR', 'APRS')
GROUP BY ALL
