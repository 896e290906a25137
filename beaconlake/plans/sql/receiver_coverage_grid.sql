SELECT date_trunc('day', ts) AS ts, receiver,
       (floor(location.lon * 10) + CASE WHEN location.lon < floor(location.lon * 10) / 10 THEN -1
                                        WHEN location.lon >= (floor(location.lon * 10) + 1) / 10 THEN 1 ELSE 0 END)::INT AS lon_cell,
       (floor(location.lat * 10) + CASE WHEN location.lat < floor(location.lat * 10) / 10 THEN -1
                                        WHEN location.lat >= (floor(location.lat * 10) + 1) / 10 THEN 1 ELSE 0 END)::INT AS lat_cell,
       count(*) AS messages, count(DISTINCT src_call) AS senders,
       max(normalized_quality) AS normalized_quality, max(distance) AS distance
FROM positions
WHERE src_call NOT LIKE 'RND%' AND dst_call IN ('OGFLR', 'OGFLR6', 'OGFLR7', 'OGNFNT', 'OGNTRK') AND plausibility = 0
  AND address IS NOT NULL AND distance IS NOT NULL AND normalized_quality IS NOT NULL
  AND location.lon IS NOT NULL AND location.lat IS NOT NULL
GROUP BY ALL
