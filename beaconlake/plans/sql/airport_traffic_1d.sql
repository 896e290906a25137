-- Daily takeoffs, landings and senders per airport from located events.
WITH located AS (
  WITH wp AS (
    SELECT DISTINCT name, code, country, lat, lon, elev, style, rwdir, rwlen, rwwidth, freq, description FROM waypoints
    WHERE NOT (name = 'name' AND code = 'code')
      AND NOT (name = '' AND code = '' AND country = '' AND lat = '' AND lon = '' AND elev = '' AND style = ''
               AND rwdir = '' AND rwlen = '' AND rwwidth = '' AND freq = '' AND description = '')
  ), ap AS (
    SELECT name, code, country AS iso2,
           (CASE WHEN substr(lon, 10, 1) = 'W' THEN -1 ELSE 1 END)
             * (TRY_CAST(substr(lon, 1, 3) AS DOUBLE) + TRY_CAST(substr(lon, 4, 6) AS DOUBLE) / 60.0) AS a_lon,
           (CASE WHEN substr(lat, 9, 1) = 'S' THEN -1 ELSE 1 END)
             * (TRY_CAST(substr(lat, 1, 2) AS DOUBLE) + TRY_CAST(substr(lat, 3, 6) AS DOUBLE) / 60.0) AS a_lat,
           TRY_CAST(substr(elev, 1, length(elev) - 1) AS DOUBLE) AS a_alt
    FROM wp
  )
  , f AS (
    SELECT src_call, receiver_ts, course, speed, altitude, lon, lat FROM (
      SELECT src_call, receiver_ts, course, speed, altitude, location.lon AS lon, location.lat AS lat,
             row_number() OVER (PARTITION BY src_call, receiver_ts ORDER BY COALESCE(error, 0), receiver COLLATE "C", ts) AS rn
      FROM positions
      WHERE dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND receiver_ts IS NOT NULL AND aircraft_type BETWEEN 1 AND 15
    ) WHERE rn = 1
  ), w AS (
    SELECT *,
      lag(receiver_ts, 2) OVER o AS t_pp, lag(receiver_ts) OVER o AS t_p, lead(receiver_ts) OVER o AS t_n, lead(receiver_ts, 2) OVER o AS t_nn,
      lag(speed, 2) OVER o AS s_pp, lag(speed) OVER o AS s_p, lead(speed) OVER o AS s_n, lead(speed, 2) OVER o AS s_nn,
      lag(lon, 2) OVER o AS x_pp, lag(lon) OVER o AS x_p, lead(lon) OVER o AS x_n, lead(lon, 2) OVER o AS x_nn,
      lag(lat, 2) OVER o AS y_pp, lag(lat) OVER o AS y_p, lead(lat) OVER o AS y_n, lead(lat, 2) OVER o AS y_nn
    FROM f WINDOW o AS (PARTITION BY src_call ORDER BY receiver_ts)
  ), l AS (
    SELECT *,
      COALESCE(epoch_us(t_p) - epoch_us(t_pp) < 30000000 AND
        2 * 6371008.77 * asin(sqrt(least(1, pow(sin(radians(y_p - y_pp) / 2), 2) + cos(radians(y_pp)) * cos(radians(y_p)) * pow(sin(radians(x_p - x_pp) / 2), 2)))) < 500, false) AS l1,
      COALESCE(epoch_us(receiver_ts) - epoch_us(t_p) < 30000000 AND
        2 * 6371008.77 * asin(sqrt(least(1, pow(sin(radians(lat - y_p) / 2), 2) + cos(radians(y_p)) * cos(radians(lat)) * pow(sin(radians(lon - x_p) / 2), 2)))) < 500, false) AS l2,
      COALESCE(epoch_us(t_n) - epoch_us(receiver_ts) < 30000000 AND
        2 * 6371008.77 * asin(sqrt(least(1, pow(sin(radians(y_n - lat) / 2), 2) + cos(radians(lat)) * cos(radians(y_n)) * pow(sin(radians(x_n - lon) / 2), 2)))) < 500, false) AS l3,
      COALESCE(epoch_us(t_nn) - epoch_us(t_n) < 30000000 AND
        2 * 6371008.77 * asin(sqrt(least(1, pow(sin(radians(y_nn - y_n) / 2), 2) + cos(radians(y_n)) * cos(radians(y_nn)) * pow(sin(radians(x_nn - x_n) / 2), 2)))) < 500, false) AS l4,
      55 / 1.852 AS up, 40 / 1.852 AS down
    FROM w
  ), e AS (
    SELECT *, CASE
      WHEN l1 AND l2 AND l3 AND l4 THEN CASE
        WHEN s_pp < up AND s_p < up AND speed > up AND s_n > up AND s_nn > up THEN 6
        WHEN s_pp > down AND s_p > down AND speed < down AND s_n < down AND s_nn < down THEN 7 END
      WHEN l1 AND l2 AND l3 THEN CASE
        WHEN s_pp < up AND s_p < up AND speed > up AND s_n > up THEN 4
        WHEN s_pp > down AND s_p > down AND speed < down AND s_n < down THEN 5 END
      WHEN l1 AND l2 THEN CASE
        WHEN s_pp < up AND s_p < up AND speed > up THEN 2
        WHEN s_pp > down AND s_p > down AND speed < down THEN 3 END
      WHEN l2 THEN CASE
        WHEN s_p < up AND speed > up THEN 0
        WHEN s_p > down AND speed < down THEN 1 END
    END AS event FROM l
  )
  , ev AS (
    SELECT src_call, receiver_ts, course, altitude, lon, lat, CAST(event AS SMALLINT) AS event FROM e WHERE event IS NOT NULL
  ), best AS (
    SELECT lon, lat, arg_min((name, iso2, a_lon, a_lat, a_alt),
                             (sqrt(pow(a_lon - lon, 2) + pow(a_lat - lat, 2)), name COLLATE "C", code COLLATE "C")) AS b
    FROM (SELECT DISTINCT lon, lat FROM ev WHERE lon IS NOT NULL AND lat IS NOT NULL), ap
    WHERE a_lon IS NOT NULL AND a_lat IS NOT NULL GROUP BY lon, lat
  )
  SELECT src_call, receiver_ts, course, event, b[1] AS airport_name, b[2] AS airport_iso2
  FROM ev JOIN best USING (lon, lat)
  WHERE altitude * 0.3048 BETWEEN b[5] - 100 AND b[5] + 200
    AND 2 * 6371008.77 * asin(sqrt(least(1, pow(sin(radians(b[4] - lat) / 2), 2)
          + cos(radians(lat)) * cos(radians(b[4])) * pow(sin(radians(b[3] - lon) / 2), 2)))) < 2500
)
SELECT CAST(receiver_ts AS DATE) AS day, airport_name, airport_iso2,
       count(CASE WHEN event % 2 = 0 THEN 1 END) AS takeoffs, count(CASE WHEN event % 2 = 1 THEN 1 END) AS landings,
       count(DISTINCT src_call) AS senders, min(CASE WHEN event % 2 = 0 THEN receiver_ts END) AS first_takeoff,
       max(CASE WHEN event % 2 = 1 THEN receiver_ts END) AS last_landing
FROM located GROUP BY ALL
