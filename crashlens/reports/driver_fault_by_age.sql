SELECT
  age_from,
  gender,
  count(DISTINCT crash_id) FILTER (blamed) AS at_fault,
  count(DISTINCT crash_id) FILTER (NOT blamed) AS not_at_fault,
  at_fault / nullif(not_at_fault, 0) AS fault_ratio
FROM (
  SELECT *
  FROM (${grouped_persons})
  JOIN (${opposed_units}) USING (crash_id, unit_nbr)
  WHERE contains(prsn_type_id, 'DRIVER')
  QUALIFY count(DISTINCT blamed) OVER (PARTITION BY crash_id) = 2
)
GROUP BY age_from, gender
