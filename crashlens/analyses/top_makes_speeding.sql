SELECT veh_make_id, count(*) AS total_offenses
FROM (${common_units})
JOIN (SELECT DISTINCT * FROM charges) USING (crash_id, unit_nbr)
JOIN (SELECT DISTINCT * FROM primary_person) USING (crash_id, unit_nbr)
WHERE contains(charge, 'SPEED') AND drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
GROUP BY veh_make_id
ORDER BY total_offenses DESC, veh_make_id NULLS FIRST
LIMIT 5
