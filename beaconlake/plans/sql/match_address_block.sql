-- Devices left-joined to the allocated address block containing them.
WITH d AS (SELECT CASE WHEN regexp_full_match(device_id, '[0-9A-Fa-f]+') THEN CAST(('0x' || device_id) AS INTEGER) END AS address
           FROM device_registry),
b AS (SELECT iso2, CAST(('0x' || lower_limit) AS INTEGER) AS lo, CAST(('0x' || upper_limit) AS INTEGER) AS hi
      FROM address_blocks WHERE iso2 <> '')
SELECT address, iso2 AS icao24bit_iso2, lo AS icao24bit_lower_limit, hi AS icao24bit_upper_limit
FROM d LEFT JOIN b ON d.address BETWEEN b.lo AND b.hi
