WITH seen AS (
  SELECT src_call, ts, max(senders_messages) AS counter FROM statuses
  WHERE dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND receiver LIKE 'GLIDERN%') GROUP BY src_call, ts
), following AS (
  SELECT *, lead(ts) OVER w AS ts_end, lead(counter) OVER w AS counter_end FROM seen WINDOW w AS (PARTITION BY src_call ORDER BY ts)
)
SELECT src_call, ts AS ts_start, ts_end,
       (epoch_us(coalesce(ts_end, TIMESTAMPTZ '2026-06-22 00:00:00+00')) - epoch_us(ts)) / 1e6 AS duration,
       counter_end < counter AS rebooted
FROM following WHERE duration >= 3600
