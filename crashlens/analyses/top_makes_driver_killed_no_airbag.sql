SELECT veh_make_id, count(DISTINCT vin) AS count_vehicles
FROM primary_person p
JOIN units USING (crash_id, unit_nbr)
WHERE contains(prsn_type_id, 'DRIVER')
  AND prsn_airbag_id = 'NOT DEPLOYED'
  AND p.death_cnt = 1
  AND contains(veh_body_styl_id, 'CAR')
GROUP BY veh_make_id
ORDER BY count_vehicles DESC, veh_make_id NULLS FIRST
LIMIT 5
