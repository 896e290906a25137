-- 15-minute status rollup.
SELECT time_bucket(INTERVAL '15 minutes', ts) AS ts, src_call, dst_call, receiver, min(ts) AS ts_first, max(ts) AS ts_last,
       arg_max_null(version, ts) AS version, arg_max_null(platform, ts) AS platform, count(*) AS messages
FROM statuses
WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK', 'OGNSDR', 'APRS')
GROUP BY ALL
