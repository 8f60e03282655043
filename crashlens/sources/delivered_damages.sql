SELECT DISTINCT
  fields[1]::BIGINT AS crash_id,
  fields[2] AS damaged_property
FROM (${checked_lines})
WHERE dataset = 'damages' AND reason IS NULL
