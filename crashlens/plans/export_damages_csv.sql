SELECT crash_id, nullif(damaged_property, '') AS damaged_property
FROM (SELECT DISTINCT * FROM damages)
