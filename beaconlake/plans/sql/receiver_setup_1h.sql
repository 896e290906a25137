-- Hourly receiver setup pivot from 'key: value' beacon lines.
SELECT time_bucket(INTERVAL '1 hour', ts) AS ts, src_call,
       arg_max_null(substr(unparsed, 10), ts) FILTER (WHERE starts_with(unparsed, 'antenna: ')) AS antenna,
       arg_max_null(substr(unparsed, 9), ts) FILTER (WHERE starts_with(unparsed, 'filter: ')) AS filter,
       arg_max_null(substr(unparsed, 12), ts) FILTER (WHERE starts_with(unparsed, 'amplifier: ')) AS amplifier,
       arg_max_null(substr(unparsed, 9), ts) FILTER (WHERE starts_with(unparsed, 'dongle: ')) AS dongle,
       arg_max_null(substr(unparsed, 7), ts) FILTER (WHERE starts_with(unparsed, 'club: ')) AS club,
       arg_max_null(substr(unparsed, 8), ts) FILTER (WHERE starts_with(unparsed, 'email: ')) AS email,
       arg_max_null(substr(unparsed, 10), ts) FILTER (WHERE starts_with(unparsed, 'website: ')) AS website,
       arg_max_null(substr(unparsed, 7), ts) FILTER (WHERE starts_with(unparsed, 'note: ')) AS note
FROM positions
WHERE dst_call IN ('OGNSDR', 'OGNSXR')
  AND (starts_with(unparsed, 'antenna: ') OR starts_with(unparsed, 'filter: ') OR starts_with(unparsed, 'amplifier: ')
       OR starts_with(unparsed, 'dongle: ') OR starts_with(unparsed, 'club: ') OR starts_with(unparsed, 'email: ')
       OR starts_with(unparsed, 'website: ') OR starts_with(unparsed, 'note: '))
GROUP BY ALL
