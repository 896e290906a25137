-- Typed firmware versions.
SELECT CAST(version AS DOUBLE) AS version, CAST(release_date AS DATE) AS release_date, CAST(expiry_date AS DATE) AS expiry_date
FROM firmware_releases
