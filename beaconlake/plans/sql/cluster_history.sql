SELECT kind, ts::DATE AS day, src_call, ts::DATE <= DATE '2026-06-20' AS clustered, count(*) AS messages,
       min(ts) AS ts_first, max(ts) AS ts_last
FROM (SELECT 'positions' AS kind, ts, src_call FROM positions UNION ALL SELECT 'statuses', ts, src_call FROM statuses)
GROUP BY ALL
