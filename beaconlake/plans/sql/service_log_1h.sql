WITH readable AS (
  SELECT source, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM service_log_lines
), timed AS (
  SELECT source, j, coalesce(j->>'http_referer', '') AS page, CASE source
    WHEN 'access' THEN try_strptime(j->>'time_local', '%d/%b/%Y:%H:%M:%S %z')
    WHEN 'database' THEN try_strptime(j->>'timestamp', '%Y-%m-%d %H:%M:%S.%g UTC')::TIMESTAMPTZ END AS logged_at
  FROM readable
)
SELECT date_trunc('hour', logged_at) AS ts, count(*) FILTER (source = 'access') AS requests,
       count(*) FILTER (source = 'access' AND try_cast(j->>'status' AS INT) BETWEEN 500 AND 599) AS failed,
       count(DISTINCT j->>'remote_addr') FILTER (source = 'access') AS visitors,
       avg(try_cast(j->>'request_time' AS DOUBLE)) FILTER (source = 'access') AS request_time,
       count(DISTINCT nullif(regexp_extract(page, 'var-sel_country=([A-Za-z0-9]+)', 1), '')) AS countries,
       count(DISTINCT nullif(regexp_extract(page, 'var-sel_airport=([A-Za-z0-9%-]+)', 1), '')) AS airports,
       count(DISTINCT nullif(regexp_extract(page, 'var-sel_sender=([A-Z0-9]+)', 1), '')) AS senders,
       count(DISTINCT nullif(regexp_extract(page, 'var-sel_receiver=([A-Za-z0-9]+)', 1), '')) AS receivers,
       count(*) FILTER (source = 'database') AS database_lines,
       count(*) FILTER (source = 'database' AND j->>'error_severity' IN ('ERROR', 'FATAL', 'PANIC')) AS database_errors
FROM timed WHERE logged_at IS NOT NULL GROUP BY 1
