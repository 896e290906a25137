-- Allocated address ranges.
SELECT iso2, CAST(('0x' || lower_limit) AS INTEGER) AS lower_limit, CAST(('0x' || upper_limit) AS INTEGER) AS upper_limit
FROM address_blocks WHERE iso2 <> ''
