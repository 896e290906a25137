-- Daily identity per call sign and original address; hardware from each 15-minute bucket's last software row.
WITH p AS (
  SELECT * FROM positions
  WHERE NOT starts_with(src_call, 'RND') AND dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND address IS NOT NULL
), q AS (
  SELECT time_bucket(INTERVAL '15 minutes', ts) AS b15, src_call, original_address, max(ts) AS last15,
         arg_max_null(hardware_version, ts) FILTER (WHERE software_version IS NOT NULL) AS hw15
  FROM p GROUP BY ALL
), hw AS (
  SELECT time_bucket(INTERVAL '1 day', b15) AS ts, src_call, original_address,
         arg_max(hw15, last15) FILTER (WHERE hw15 IS NOT NULL) AS hardware_version
  FROM q GROUP BY ALL
), d AS (
  SELECT time_bucket(INTERVAL '1 day', ts) AS ts, src_call, original_address, min(ts) AS ts_first, max(ts) AS ts_last,
         arg_max_null(location.lon, ts) AS lon, arg_max_null(location.lat, ts) AS lat, arg_max_null(altitude, ts) AS altitude,
         arg_max_null(address_type, ts) AS address_type, arg_max_null(aircraft_type, ts) AS aircraft_type,
         arg_max_null(is_stealth, ts) AS is_stealth, arg_max_null(is_notrack, ts) AS is_notrack,
         arg_max_null(address, ts) AS address,
         arg_max(software_version, ts) FILTER (WHERE software_version IS NOT NULL) AS software_version,
         count(*) AS messages, count(DISTINCT time_bucket(INTERVAL '15 minutes', ts)) AS buckets_15m
  FROM p GROUP BY ALL
)
SELECT d.ts, d.src_call, d.original_address, ts_first, ts_last, lon, lat, altitude, address_type, aircraft_type,
       is_stealth, is_notrack, address, software_version, hw.hardware_version, messages, buckets_15m
FROM d JOIN hw ON d.ts = hw.ts AND d.src_call = hw.src_call
  AND d.original_address IS NOT DISTINCT FROM hw.original_address
