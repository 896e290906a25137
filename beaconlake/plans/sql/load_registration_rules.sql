-- Rules with the sixteen type columns folded into one array.
SELECT iso2, regex, description,
       CAST(list_filter([unknown, glider, tow_plane, helicopter, parachute, drop_plane, hang_glider, para_glider,
                         powered_aircraft, jet_aircraft, ufo, balloon, airship, uav, ground_support, static_object],
                        lambda x: x IS NOT NULL) AS SMALLINT[]) AS aircraft_types
FROM registration_rules
