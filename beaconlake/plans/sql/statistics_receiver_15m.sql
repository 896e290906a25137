-- 15-minute per-receiver statistics by protocol, built on 5-minute groups.
WITH p AS (
  SELECT * FROM positions
  WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND address IS NOT NULL
), g AS (
  SELECT time_bucket(INTERVAL '5 minutes', ts) AS b5, src_call, dst_call, receiver, original_address, plausibility,
         max(distance) AS dmax, max(normalized_quality) AS qmax, count(*) AS n
  FROM p GROUP BY ALL
)
SELECT time_bucket(INTERVAL '15 minutes', b5) AS ts, receiver,
       sum(n) FILTER (WHERE dst_call = 'OGFLR') AS messages_ogflr,
       sum(n) FILTER (WHERE dst_call = 'OGNFNT') AS messages_ognfnt,
       sum(n) FILTER (WHERE dst_call = 'OGNTRK') AS messages_ogntrk,
       count(DISTINCT src_call) FILTER (WHERE dst_call = 'OGFLR') AS senders_ogflr,
       count(DISTINCT src_call) FILTER (WHERE dst_call = 'OGNFNT') AS senders_ognfnt,
       count(DISTINCT src_call) FILTER (WHERE dst_call = 'OGNTRK') AS senders_ogntrk,
       max(dmax) AS distance,
       max(dmax) FILTER (WHERE dst_call = 'OGFLR') AS distance_ogflr,
       max(dmax) FILTER (WHERE dst_call = 'OGNFNT') AS distance_ognfnt,
       max(dmax) FILTER (WHERE dst_call = 'OGNTRK') AS distance_ogntrk,
       max(dmax) FILTER (WHERE plausibility = 0 AND dmax IS NOT NULL AND qmax IS NOT NULL) AS distance_confirmed,
       max(qmax) AS normalized_quality,
       max(qmax) FILTER (WHERE dst_call = 'OGFLR') AS normalized_quality_ogflr,
       max(qmax) FILTER (WHERE dst_call = 'OGNFNT') AS normalized_quality_ognfnt,
       max(qmax) FILTER (WHERE dst_call = 'OGNTRK') AS normalized_quality_ogntrk,
       max(qmax) FILTER (WHERE plausibility = 0 AND dmax IS NOT NULL AND qmax IS NOT NULL) AS normalized_quality_confirmed,
       sum(n) AS messages, count(*) AS buckets_5m
FROM g GROUP BY ALL
