-- Receiver snapshot: traffic heard, own positions, own statuses.
WITH heard AS (
  SELECT receiver AS src_call, min(ts) AS ts_first_sender, max(ts) AS ts_last_sender, count(*) AS messages_sender
  FROM positions
  WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND address IS NOT NULL
  GROUP BY 1
), own AS (
  SELECT src_call, min(ts) AS ts_first_position, max(ts) AS ts_last_position,
         arg_max_null(location.lon, ts) AS lon, arg_max_null(location.lat, ts) AS lat,
         arg_max_null(altitude, ts) AS altitude, count(*) AS messages_position
  FROM positions WHERE dst_call = 'OGNSDR' AND NOT starts_with(src_call, 'RND') GROUP BY 1
), st AS (
  SELECT src_call, min(ts) AS ts_first_status, max(ts) AS ts_last_status,
         arg_max_null(version, ts) AS version, arg_max_null(platform, ts) AS platform, count(*) AS messages_status
  FROM statuses
  WHERE NOT starts_with(src_call, 'RND') AND (dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN')))
  GROUP BY 1
)
SELECT COALESCE(heard.src_call, own.src_call, st.src_call) AS src_call, ts_first_sender, ts_last_sender, messages_sender,
       ts_first_position, ts_last_position, lon, lat, altitude, messages_position,
       ts_first_status, ts_last_status, version, platform, messages_status
FROM heard FULL JOIN own ON heard.src_call = own.src_call
FULL JOIN st ON COALESCE(heard.src_call, own.src_call) = st.src_call
