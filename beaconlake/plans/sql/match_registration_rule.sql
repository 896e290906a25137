-- Devices left-joined to every rule matching the whole registration.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(device_id, '[0-9A-Fa-f]+') THEN CAST(('0x' || device_id) AS INTEGER) END AS address,
         CAST(CASE device_type WHEN 'I' THEN 1 WHEN 'F' THEN 2 WHEN 'O' THEN 3 END AS SMALLINT) AS address_type,
         aircraft_model AS model, TRY_CAST(aircraft_type AS SMALLINT) AS model_type, registration, cn,
         tracked = 'N' AS is_notrack, identified = 'N' AS is_noident
  FROM device_registry
), rules AS (
  SELECT iso2, regex, description,
         CAST(list_filter([unknown, glider, tow_plane, helicopter, parachute, drop_plane, hang_glider, para_glider,
                           powered_aircraft, jet_aircraft, ufo, balloon, airship, uav, ground_support, static_object],
                          lambda x: x IS NOT NULL) AS SMALLINT[]) AS aircraft_types
  FROM registration_rules
)
SELECT d.address, d.registration, rules.iso2 AS registration_iso2, rules.regex AS registration_regex,
       rules.aircraft_types AS registration_aircraft_types
FROM d LEFT JOIN rules ON regexp_full_match(d.registration, rules.regex)
