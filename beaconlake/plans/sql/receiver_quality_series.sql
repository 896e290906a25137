-- Daily maximum normalized quality per receiver.
SELECT time_bucket(INTERVAL '1 day', ts) AS ts, receiver, max(normalized_quality) AS normalized_quality
FROM positions
WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND address IS NOT NULL
GROUP BY ALL
