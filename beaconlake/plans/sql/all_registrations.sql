-- Distinct union of the four registries.
WITH ddb AS (
  SELECT CASE WHEN regexp_full_match(device_id, '[0-9A-Fa-f]+') THEN CAST(('0x' || device_id) AS INTEGER) END AS address,
         registration, cn, aircraft_model AS model FROM device_registry
), osky AS (
  SELECT address, registration, model FROM (
    SELECT CAST(('0x' || icao24) AS INTEGER) AS address, registration, model,
           row_number() OVER (PARTITION BY CAST(('0x' || icao24) AS INTEGER)
                              ORDER BY registration COLLATE "C" NULLS FIRST, manufacturername COLLATE "C" NULLS FIRST,
                                       model COLLATE "C" NULLS FIRST) AS rn
    FROM aircraft_registry WHERE regexp_full_match(icao24, '[0-9A-Fa-f]+')) WHERE rn = 1
), wg AS (
  SELECT address, registration, cn, model FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY until DESC NULLS LAST, registration COLLATE "C" NULLS LAST,
                                 cn COLLATE "C" NULLS LAST, model COLLATE "C" NULLS LAST, pilot COLLATE "C" NULLS LAST) AS rn
    FROM (SELECT DISTINCT CASE WHEN regexp_full_match(id, '[0-9A-Fa-f]+') THEN CAST(('0x' || id) AS INTEGER) END AS address,
                 name AS registration, competition_id AS cn, aircraft.name AS model, TRY_CAST(until AS TIMESTAMPTZ) AS until,
                 account.name AS pilot FROM pilot_devices)) WHERE rn = 1
), fn AS (
  SELECT DISTINCT CAST(('0x' || trim(substr(rec, 1, 6), ' ')) AS INTEGER) AS address, trim(substr(rec, 70, 7), ' ') AS registration,
         trim(substr(rec, 77, 3), ' ') AS cn, trim(substr(rec, 49, 21), ' ') AS model
  FROM (SELECT DISTINCT array_to_string(list_transform(range(0, 86),
                 lambda i: chr(CAST(('0x' || substr(line, 2 * i + 1, 2)) AS INTEGER))), '') AS rec
        FROM device_file_lines WHERE regexp_full_match(line, '[0-9A-Fa-f]{172}'))
)
SELECT DISTINCT * FROM (
  SELECT 'DDB' AS source, address, registration, cn, model FROM ddb
  UNION ALL SELECT 'OpenSky', address, registration, CAST(NULL AS VARCHAR), model FROM osky
  UNION ALL SELECT 'WeGlide', address, registration, cn, model FROM wg
  UNION ALL SELECT 'Flarmnet', address, registration, NULLIF(cn, ''), model FROM fn
)
