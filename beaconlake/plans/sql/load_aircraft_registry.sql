-- One typed aircraft row per address.
SELECT address, registration, manufacturer, model FROM (
  SELECT CAST(('0x' || icao24) AS INTEGER) AS address, registration, manufacturername AS manufacturer, model,
         row_number() OVER (PARTITION BY CAST(('0x' || icao24) AS INTEGER)
                            ORDER BY registration COLLATE "C" NULLS FIRST, manufacturername COLLATE "C" NULLS FIRST,
                                     model COLLATE "C" NULLS FIRST) AS rn
  FROM aircraft_registry WHERE regexp_full_match(icao24, '[0-9A-Fa-f]+')
) WHERE rn = 1
