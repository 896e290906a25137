-- Newest row of each station change log.
WITH rs AS (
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
), rp AS (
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
), sc AS (
  WITH r AS (
    SELECT DISTINCT src_call, ts, address_type, aircraft_type, is_stealth, is_notrack, address, software_version,
           hardware_version, original_address, hash(p) AS h
    FROM positions AS p
    WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND address IS NOT NULL
  ), g AS (
    SELECT *, count(CASE WHEN software_version IS NOT NULL OR hardware_version IS NOT NULL OR original_address IS NOT NULL
                    THEN 1 END) OVER (PARTITION BY src_call ORDER BY ts, h ROWS UNBOUNDED PRECEDING) AS grp
    FROM r
  ), f AS (
    SELECT src_call, ts, h, address_type, aircraft_type, is_stealth, is_notrack, address,
           first_value(software_version) OVER w AS software_version, first_value(hardware_version) OVER w AS hardware_version,
           first_value(original_address) OVER w AS original_address
    FROM g WINDOW w AS (PARTITION BY src_call, grp ORDER BY ts, h)
  ), n AS (
    SELECT *,
      lag(address_type, 2) OVER o AS at_pp, lag(address_type) OVER o AS at_p, lead(address_type) OVER o AS at_n,
      lag(aircraft_type, 2) OVER o AS ac_pp, lag(aircraft_type) OVER o AS ac_p, lead(aircraft_type) OVER o AS ac_n,
      lag(is_stealth, 2) OVER o AS st_pp, lag(is_stealth) OVER o AS st_p, lead(is_stealth) OVER o AS st_n,
      lag(is_notrack, 2) OVER o AS nt_pp, lag(is_notrack) OVER o AS nt_p, lead(is_notrack) OVER o AS nt_n,
      lag(address, 2) OVER o AS ad_pp, lag(address) OVER o AS ad_p, lead(address) OVER o AS ad_n,
      lag(software_version) OVER o AS sw_p, lag(hardware_version) OVER o AS hw_p, lag(original_address) OVER o AS oa_p
    FROM f WINDOW o AS (PARTITION BY src_call ORDER BY ts, h)
  ), e AS (
    SELECT *, CASE WHEN at_pp IS NOT NULL AND at_p IS NOT NULL THEN
        (CASE WHEN at_pp = at_p AND at_p <> address_type AND at_n IS NOT NULL AND at_n = address_type THEN 1 ELSE 0 END)
      + (CASE WHEN ac_pp = ac_p AND ac_p <> aircraft_type AND ac_n IS NOT NULL AND ac_n = aircraft_type THEN 2 ELSE 0 END)
      + (CASE WHEN st_pp = st_p AND st_p <> is_stealth AND st_n IS NOT NULL AND st_n = is_stealth THEN 4 ELSE 0 END)
      + (CASE WHEN nt_pp = nt_p AND nt_p <> is_notrack AND nt_n IS NOT NULL AND nt_n = is_notrack THEN 8 ELSE 0 END)
      + (CASE WHEN ad_pp = ad_p AND ad_p <> address AND ad_n IS NOT NULL AND ad_n = address THEN 16 ELSE 0 END)
      + (CASE WHEN software_version IS NOT NULL AND (sw_p IS NULL OR sw_p <> software_version) THEN 32 ELSE 0 END)
      + (CASE WHEN hardware_version IS NOT NULL AND (hw_p IS NULL OR hw_p <> hardware_version) THEN 64 ELSE 0 END)
      + (CASE WHEN original_address IS NOT NULL AND (oa_p IS NULL OR oa_p <> original_address) THEN 128 ELSE 0 END)
      ELSE 0 END AS event
    FROM n
  )
  SELECT src_call, ts, address_type, aircraft_type, is_stealth, is_notrack, address, software_version, hardware_version,
         original_address, CAST(event AS SMALLINT) AS event
  FROM e WHERE at_p IS NULL OR event <> 0
), allrows AS (
  SELECT 'receiver_status' AS kind, src_call, ts, event, receiver, version, platform, CAST(NULL AS INTEGER) AS altitude,
         CAST(NULL AS DOUBLE) AS lon, CAST(NULL AS DOUBLE) AS lat FROM rs
  UNION ALL SELECT 'receiver_position', src_call, ts, event, NULL, NULL, NULL, altitude, lon, lat FROM rp
  UNION ALL SELECT 'sender_config', src_call, ts, event, NULL, NULL, NULL, NULL, NULL, NULL FROM sc
)
SELECT kind, src_call, ts, event, receiver, version, platform, altitude, lon, lat FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, src_call ORDER BY ts DESC) AS rn FROM allrows
) WHERE rn = 1
