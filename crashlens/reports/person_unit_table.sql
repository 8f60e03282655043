SELECT
  crash_id,
  unit_nbr,
  p.* EXCLUDE (crash_id, unit_nbr) RENAME (death_cnt AS person_death_cnt),
  u.* EXCLUDE (crash_id, unit_nbr) RENAME (death_cnt AS unit_death_cnt),
  CASE
    WHEN u.crash_id IS NULL THEN 'person_only' WHEN p.crash_id IS NULL THEN 'unit_only' ELSE 'both'
  END AS found_in
FROM (SELECT DISTINCT * FROM primary_person) p
FULL JOIN (SELECT DISTINCT * FROM units) u USING (crash_id, unit_nbr)
