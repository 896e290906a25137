-- Daily rollup of stations' own OGNSDR beacons.
WITH p AS (SELECT * FROM positions WHERE dst_call = 'OGNSDR' AND NOT starts_with(src_call, 'RND')),
g AS (
  SELECT time_bucket(INTERVAL '1 day', ts) AS ts, src_call, receiver, min(ts) AS ts_first, max(ts) AS ts_last,
         arg_max_null(location.lon, ts) AS lon, arg_max_null(location.lat, ts) AS lat,
         arg_max_null(altitude, ts) AS altitude, count(*) AS messages,
         count(DISTINCT (time_bucket(INTERVAL '5 minutes', ts), original_address, plausibility)) AS buckets_5m,
         arg_min_null(location.lon, ts) AS lon0, arg_min_null(location.lat, ts) AS lat0,
         arg_min_null(altitude, ts) AS alt0
  FROM p GROUP BY ALL
)
SELECT ts, src_call, receiver, ts_first, ts_last, lon, lat, altitude, messages, buckets_5m,
       CASE WHEN lon0 IS NULL OR lat0 IS NULL OR lon IS NULL OR lat IS NULL THEN NULL
            ELSE lon0 <> lon OR lat0 <> lat END AS location_changed,
       alt0 <> altitude AS altitude_changed
FROM g
