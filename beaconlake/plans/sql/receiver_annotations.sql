-- Server changes and reboots from consecutive status rows per station.
WITH s AS (
  SELECT src_call, ts, receiver, senders_messages,
         lag(receiver) OVER o AS r_p, lag(senders_messages) OVER o AS m_p
  FROM statuses WINDOW o AS (PARTITION BY src_call ORDER BY ts, receiver COLLATE "C", senders_messages NULLS FIRST)
)
SELECT src_call, ts, 'server changed' AS event, r_p || ' to ' || receiver AS description FROM s
WHERE r_p IS NOT NULL AND r_p <> receiver
UNION ALL
SELECT src_call, ts, 'reboot' AS event, CAST(NULL AS VARCHAR) AS description FROM s
WHERE senders_messages IS NOT NULL AND m_p > senders_messages
