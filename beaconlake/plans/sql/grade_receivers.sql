-- Health grades per station.
WITH r AS (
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
), w AS (
  WITH st AS (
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
  ), rse AS (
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
  ), rpe AS (
    WITH s AS (
      SELECT DISTINCT src_call, ts, altitude, location.lon AS lon, location.lat AS lat FROM positions
      WHERE (dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN')))
        AND altitude IS NOT NULL AND location IS NOT NULL
    ), m AS (
      SELECT *, lag(altitude) OVER o AS a_p, lag(lon) OVER o AS x_p, lag(lat) OVER o AS y_p, row_number() OVER o AS rn
      FROM s WINDOW o AS (PARTITION BY src_call ORDER BY ts, altitude, lon, lat)
    ), e AS (
      SELECT *, CASE WHEN rn = 1 THEN 0 ELSE (CASE WHEN a_p <> altitude THEN 1 ELSE 0 END)
        + (CASE WHEN x_p <> lon OR y_p <> lat THEN 2 ELSE 0 END) END AS event FROM m
    )
    SELECT src_call, ts, altitude, lon, lat, CAST(event AS SMALLINT) AS event FROM e WHERE rn = 1 OR event <> 0
  ), dist AS (
    SELECT receiver AS src_call, max(distance_confirmed) AS distance_confirmed_max FROM st
    WHERE ts >= TIMESTAMPTZ '2026-06-22 00:00:00+00' - INTERVAL 7 DAY AND ts < TIMESTAMPTZ '2026-06-22 00:00:00+00' GROUP BY 1
  ), health AS (
    SELECT src_call, max(cpu_temperature) AS cpu_temperature_max, avg(rf_correction_automatic) AS rf_correction_automatic_avg
    FROM statuses WHERE ts >= TIMESTAMPTZ '2026-06-22 00:00:00+00' - INTERVAL 7 DAY AND ts < TIMESTAMPTZ '2026-06-22 00:00:00+00' GROUP BY 1
  ), sb AS (
    SELECT src_call, count(CASE WHEN event & 1 <> 0 THEN 1 END) AS reboots, count(CASE WHEN event & 2 <> 0 THEN 1 END) AS server_changes,
           count(CASE WHEN event & 4 <> 0 THEN 1 END) AS version_changes, count(CASE WHEN event & 8 <> 0 THEN 1 END) AS platform_changes
    FROM rse WHERE ts >= TIMESTAMPTZ '2026-06-22 00:00:00+00' - INTERVAL 7 DAY AND ts < TIMESTAMPTZ '2026-06-22 00:00:00+00' GROUP BY 1
  ), pb AS (
    SELECT src_call, count(CASE WHEN event & 1 <> 0 THEN 1 END) AS altitude_changes,
           count(CASE WHEN event & 2 <> 0 THEN 1 END) AS location_changes
    FROM rpe WHERE ts >= TIMESTAMPTZ '2026-06-22 00:00:00+00' - INTERVAL 7 DAY AND ts < TIMESTAMPTZ '2026-06-22 00:00:00+00' GROUP BY 1
  ), k AS (
    SELECT src_call FROM dist UNION SELECT src_call FROM health UNION SELECT src_call FROM sb UNION SELECT src_call FROM pb
  )
  SELECT k.src_call, distance_confirmed_max, cpu_temperature_max, rf_correction_automatic_avg, reboots, server_changes,
         version_changes, platform_changes, altitude_changes, location_changes
  FROM k LEFT JOIN dist USING (src_call) LEFT JOIN health USING (src_call) LEFT JOIN sb USING (src_call)
  LEFT JOIN pb USING (src_call)
)
SELECT r.src_call,
       CASE WHEN TIMESTAMPTZ '2026-06-22 00:00:00+00' - r.ts_last_position < INTERVAL 1 HOUR THEN 'ONLINE' ELSE 'OFFLINE' END AS online,
       CASE WHEN r.ts_last_sender > TIMESTAMPTZ '2026-06-22 00:00:00+00' - INTERVAL 3 DAY THEN 'GOOD'
            WHEN r.ts_last_sender > TIMESTAMPTZ '2026-06-22 00:00:00+00' - INTERVAL 7 DAY THEN 'WARNING' ELSE 'BLIND' END AS sighted,
       distance_confirmed_max AS range_distance,
       CASE WHEN distance_confirmed_max IS NULL THEN '' WHEN distance_confirmed_max < 10000 THEN 'BLIND'
            WHEN distance_confirmed_max < 25000 THEN 'WARNING' ELSE 'GOOD' END AS range_check,
       cpu_temperature_max AS cpu_temp, CASE WHEN cpu_temperature_max IS NULL THEN '' WHEN cpu_temperature_max < 70 THEN 'OK' WHEN cpu_temperature_max < 80 THEN 'WARNING' ELSE 'ERROR' END AS cpu_temp_check,
       rf_correction_automatic_avg AS rf_corr, CASE WHEN abs(rf_correction_automatic_avg) IS NULL THEN '' WHEN abs(rf_correction_automatic_avg) < 10 THEN 'OK' WHEN abs(rf_correction_automatic_avg) < 20 THEN 'WARNING' ELSE 'ERROR' END AS rf_corr_check,
       reboots, CASE WHEN reboots IS NULL THEN '' WHEN reboots < 14 THEN 'OK' WHEN reboots < 28 THEN 'WARNING' ELSE 'ERROR' END AS reboots_check,
       server_changes, CASE WHEN server_changes IS NULL THEN '' WHEN server_changes < 28 THEN 'OK' WHEN server_changes < 56 THEN 'WARNING' ELSE 'ERROR' END AS server_changes_check,
       altitude_changes, CASE WHEN altitude_changes IS NULL THEN '' WHEN altitude_changes = 0 THEN 'OK' ELSE 'WARNING' END
         AS altitude_changes_check,
       location_changes, CASE WHEN location_changes IS NULL THEN '' WHEN location_changes = 0 THEN 'OK' ELSE 'ERROR' END
         AS location_changes_check
FROM r LEFT JOIN w ON r.src_call = w.src_call
