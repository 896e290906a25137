-- 15-minute identity per call sign and original address.
SELECT time_bucket(INTERVAL '15 minutes', ts) AS ts, src_call, original_address, min(ts) AS ts_first, max(ts) AS ts_last,
       arg_max_null(location.lon, ts) AS lon, arg_max_null(location.lat, ts) AS lat, arg_max_null(altitude, ts) AS altitude,
       arg_max_null(address_type, ts) AS address_type, arg_max_null(aircraft_type, ts) AS aircraft_type,
       arg_max_null(is_stealth, ts) AS is_stealth, arg_max_null(is_notrack, ts) AS is_notrack,
       arg_max_null(address, ts) AS address,
       arg_max_null(software_version, ts) FILTER (WHERE software_version IS NOT NULL) AS software_version,
       arg_max_null(hardware_version, ts) FILTER (WHERE software_version IS NOT NULL) AS hardware_version,
       count(*) AS messages
FROM positions
WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND address IS NOT NULL
GROUP BY ALL
