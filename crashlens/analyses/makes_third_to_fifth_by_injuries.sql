SELECT veh_make_id
FROM (SELECT DISTINCT * FROM primary_person)
JOIN (SELECT DISTINCT * FROM units) USING (crash_id, unit_nbr)
WHERE veh_make_id <> 'NA'
  AND prsn_injry_sev_id IN (
    'KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY'
  )
GROUP BY veh_make_id
QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) BETWEEN 3 AND 5
