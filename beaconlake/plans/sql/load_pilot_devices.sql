-- One pilot-device row per address: latest validity, then smallest registration.
WITH r AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(id, '[0-9A-Fa-f]+') THEN CAST(('0x' || id) AS INTEGER) END AS address,
         name AS registration, competition_id AS cn, aircraft.name AS model, TRY_CAST(until AS TIMESTAMPTZ) AS until,
         account.name AS pilot
  FROM pilot_devices
)
SELECT address, registration, cn, model, until, pilot FROM (
  SELECT *, row_number() OVER (PARTITION BY address ORDER BY until DESC NULLS LAST, registration COLLATE "C" NULLS LAST,
                               cn COLLATE "C" NULLS LAST, model COLLATE "C" NULLS LAST, pilot COLLATE "C" NULLS LAST) AS rn
  FROM r
) WHERE rn = 1
