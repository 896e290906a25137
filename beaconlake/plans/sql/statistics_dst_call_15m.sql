-- Unfiltered 15-minute message counts per protocol and receiver.
SELECT time_bucket(INTERVAL '15 minutes', ts) AS ts, dst_call, receiver, count(*) AS messages FROM positions GROUP BY ALL
