-- Station status runs: reboot, server, version, platform changes.
WITH s AS (
  SELECT DISTINCT src_call, ts, receiver, version, platform, COALESCE(senders_messages, 0) AS senders_messages
  FROM statuses
  WHERE (dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN')))
    AND version IS NOT NULL AND platform IS NOT NULL
), m AS (
  SELECT *, lag(senders_messages) OVER o AS sm_p, lag(receiver) OVER o AS r_p, lag(version) OVER o AS v_p,
         lag(platform) OVER o AS pl_p, row_number() OVER o AS rn
  FROM s WINDOW o AS (PARTITION BY src_call ORDER BY ts, receiver COLLATE "C", version COLLATE "C", platform COLLATE "C", senders_messages)
), e AS (
  SELECT *, CASE WHEN rn = 1 THEN 0 ELSE
    (CASE WHEN sm_p > senders_messages THEN 1 ELSE 0 END) + (CASE WHEN r_p <> receiver THEN 2 ELSE 0 END)
    + (CASE WHEN v_p <> version THEN 4 ELSE 0 END) + (CASE WHEN pl_p <> platform THEN 8 ELSE 0 END) END AS event
  FROM m
), r AS (
  SELECT *, sum(CASE WHEN rn = 1 OR event <> 0 THEN 1 ELSE 0 END) OVER (PARTITION BY src_call ORDER BY ts, receiver COLLATE "C",
      version COLLATE "C", platform COLLATE "C", senders_messages ROWS UNBOUNDED PRECEDING) AS run
  FROM e
)
SELECT src_call, min(ts) AS ts, arg_min(receiver, ts) AS receiver, arg_min(version, ts) AS version,
       arg_min(platform, ts) AS platform, CAST(arg_min(event, ts) AS SMALLINT) AS event,
       max(senders_messages) AS senders_messages
FROM r GROUP BY src_call, run
