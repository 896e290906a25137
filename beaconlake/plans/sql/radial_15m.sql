-- Polar diagram: 30-degree bearing sectors (half-to-even rounding).
SELECT time_bucket(INTERVAL '15 minutes', ts) AS ts, src_call, receiver,
       CAST((((CAST(round_even(bearing, 0) AS INTEGER) + 195) % 360) // 30) * 30 AS INTEGER) AS sector,
       max(distance) AS distance, max(normalized_quality) AS normalized_quality, count(*) AS messages
FROM positions
WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGFLR6', 'OGFLR7', 'OGNFNT', 'OGNTRK')
  AND plausibility = 0 AND address IS NOT NULL AND bearing IS NOT NULL AND distance IS NOT NULL
  AND normalized_quality IS NOT NULL
GROUP BY ALL
