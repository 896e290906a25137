-- 16-point compass names of every distinct bearing.
SELECT bearing, CASE
  WHEN bearing < 11.25 THEN 'N' WHEN bearing < 33.75 THEN 'NNE' WHEN bearing < 56.25 THEN 'NE'
  WHEN bearing < 78.75 THEN 'ENE' WHEN bearing < 101.25 THEN 'E' WHEN bearing < 123.75 THEN 'ESE'
  WHEN bearing < 146.25 THEN 'SE' WHEN bearing < 168.75 THEN 'SSE' WHEN bearing < 191.25 THEN 'S'
  WHEN bearing < 213.75 THEN 'SSW' WHEN bearing < 236.25 THEN 'SW' WHEN bearing < 258.75 THEN 'WSW'
  WHEN bearing < 281.25 THEN 'W' WHEN bearing < 303.75 THEN 'WNW' WHEN bearing < 326.25 THEN 'NW'
  WHEN bearing < 348.75 THEN 'NNW' ELSE 'N' END AS direction
FROM (SELECT DISTINCT bearing FROM positions)
