-- Display labels of senders: hex address, type names and the address block's flag.
WITH s AS (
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
  ), g AS (
    SELECT d.*, hw.hardware_version FROM d JOIN hw ON d.ts = hw.ts AND d.src_call = hw.src_call
      AND d.original_address IS NOT DISTINCT FROM hw.original_address
  )
  SELECT src_call,
         CASE WHEN count(original_address) = 0 THEN NULL
              ELSE list_sort(list_distinct(list(original_address) FILTER (WHERE original_address IS NOT NULL))) END
           AS original_addresses,
         min(ts_first) AS ts_first, max(ts_last) AS ts_last,
         arg_max_null(lon, ts_last) AS lon, arg_max_null(lat, ts_last) AS lat, arg_max_null(altitude, ts_last) AS altitude,
         arg_max(address_type, ts_last) FILTER (WHERE address_type IS NOT NULL) AS address_type,
         arg_max(aircraft_type, ts_last) FILTER (WHERE aircraft_type IS NOT NULL) AS aircraft_type,
         arg_max(is_stealth, ts_last) FILTER (WHERE is_stealth IS NOT NULL) AS is_stealth,
         arg_max(is_notrack, ts_last) FILTER (WHERE is_notrack IS NOT NULL) AS is_notrack,
         arg_max(address, ts_last) FILTER (WHERE address IS NOT NULL) AS address,
         arg_max(software_version, ts_last) FILTER (WHERE software_version IS NOT NULL) AS software_version,
         arg_max(hardware_version, ts_last) FILTER (WHERE hardware_version IS NOT NULL) AS hardware_version,
         0 AS changed, sum(messages) AS messages, 0 AS buckets_5m, sum(buckets_15m) AS buckets_15m, count(*) AS buckets_1d
  FROM g GROUP BY src_call
), b AS (
  SELECT iso2, CAST(('0x' || lower_limit) AS INTEGER) AS lower_limit, CAST(('0x' || upper_limit) AS INTEGER) AS upper_limit
  FROM address_blocks WHERE iso2 <> ''
), j AS (
  SELECT s.src_call, s.address, s.address_type, s.aircraft_type, b.iso2, b.lower_limit
  FROM s LEFT JOIN b ON s.address BETWEEN b.lower_limit AND b.upper_limit
), one AS (
  SELECT src_call, arg_min_null((address, address_type, aircraft_type, iso2), lower_limit) AS r FROM j GROUP BY src_call
)
SELECT src_call,
       CASE WHEN r[1] IS NOT NULL THEN lpad(upper(printf('%x', r[1])), 6, '0') END AS address_hex,
       CASE r[2] WHEN 1 THEN 'ICAO' WHEN 2 THEN 'FLARM' WHEN 3 THEN 'OGN' ELSE '?' END AS address_type_label,
       CASE WHEN r[3] BETWEEN 1 AND 15 THEN ['(MOTOR)GLIDER', 'TOWPLANE', 'HELICOPTER', 'SKYDIVER', 'DROPPLANE',
            'HANGGLIDER', 'PARAGLIDER', 'PLANE', 'JET', 'UFO', 'BALLOON', 'AIRSHIP', 'UAV', 'GROUND SUPPORT',
            'STATIC OBJECT'][r[3]] ELSE '???' END AS aircraft_type_label,
       CASE WHEN r[4] IS NULL OR r[4] = '' THEN '' ELSE array_to_string(list_transform(range(1, length(r[4]) + 1), lambda i: chr(ascii(substr(r[4], i, 1)) + 127397)), '') END AS flag
FROM one
