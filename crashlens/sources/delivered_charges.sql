SELECT DISTINCT
  fields[1]::BIGINT AS crash_id,
  fields[2]::INT AS unit_nbr,
  fields[3]::INT AS prsn_nbr,
  fields[4] AS charge,
  fields[5] AS charge_cat_id,
  fields[6] AS citation_nbr
FROM (${checked_lines})
WHERE dataset = 'charges' AND reason IS NULL
