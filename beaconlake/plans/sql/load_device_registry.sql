-- Typed device rows.
SELECT CASE WHEN regexp_full_match(device_id, '[0-9A-Fa-f]+') THEN CAST(('0x' || device_id) AS INTEGER) END AS address,
       CAST(CASE device_type WHEN 'I' THEN 1 WHEN 'F' THEN 2 WHEN 'O' THEN 3 END AS SMALLINT) AS address_type,
       aircraft_model AS model, TRY_CAST(aircraft_type AS SMALLINT) AS model_type, registration, cn,
       tracked = 'N' AS is_notrack, identified = 'N' AS is_noident
FROM device_registry
