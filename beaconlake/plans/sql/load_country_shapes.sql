-- One row per polygon part with the outer ring's bounding box.
SELECT iso_a2_eh, CAST(i - 1 AS INTEGER) AS part, geom[i] AS rings,
       list_min(list_transform(geom[i][1], lambda p: p.lon)) AS lon_min,
       list_max(list_transform(geom[i][1], lambda p: p.lon)) AS lon_max,
       list_min(list_transform(geom[i][1], lambda p: p.lat)) AS lat_min,
       list_max(list_transform(geom[i][1], lambda p: p.lat)) AS lat_max
FROM country_shapes, range(1, len(geom) + 1) AS t(i)
