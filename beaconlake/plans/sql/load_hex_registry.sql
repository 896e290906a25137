-- Fixed-width device-file records decoded from hex as Latin-1 text.
WITH r AS (
  SELECT DISTINCT array_to_string(list_transform(range(0, 86),
           lambda i: chr(CAST(('0x' || substr(line, 2 * i + 1, 2)) AS INTEGER))), '') AS rec
  FROM device_file_lines WHERE regexp_full_match(line, '[0-9A-Fa-f]{172}')
)
SELECT DISTINCT CASE WHEN regexp_full_match(trim(substr(rec, 1, 6), ' '), '[0-9A-Fa-f]+')
                     THEN CAST(('0x' || trim(substr(rec, 1, 6), ' ')) AS INTEGER) END AS address,
       trim(substr(rec, 7, 21), ' ') AS owner, trim(substr(rec, 28, 21), ' ') AS airport,
       trim(substr(rec, 49, 21), ' ') AS model, trim(substr(rec, 70, 7), ' ') AS registration,
       trim(substr(rec, 77, 3), ' ') AS cn, trim(substr(rec, 80, 7), ' ') AS radio
FROM r
