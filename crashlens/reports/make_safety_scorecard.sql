SELECT
  veh_make_id,
  count(DISTINCT unit) AS unit_count,
  count(DISTINCT unit) FILTER (prsn_injry_sev_id IN (
    'KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY'
  )) AS casualty_units,
  count(DISTINCT unit) FILTER (died) AS fatal_units,
  count(DISTINCT unit) FILTER (
    veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
  ) AS wrecked_units,
  count(DISTINCT unit) FILTER (speeding) AS speeding_units,
  casualty_units / unit_count AS casualty_rate
FROM (SELECT *, (crash_id, unit_nbr) AS unit FROM units)
LEFT JOIN (
  SELECT DISTINCT crash_id, unit_nbr, prsn_injry_sev_id, death_cnt = 1 AS died FROM primary_person
) USING (crash_id, unit_nbr)
LEFT JOIN (
  SELECT DISTINCT crash_id, unit_nbr, contains(charge, 'SPEED') AS speeding FROM charges
) USING (crash_id, unit_nbr)
WHERE veh_make_id <> 'NA' AND unit_nbr IS NOT NULL
GROUP BY veh_make_id
