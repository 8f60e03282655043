SELECT veh_lic_state_id, count(DISTINCT crash_id) AS crash_count
FROM units
WHERE crash_id IN (SELECT crash_id FROM primary_person WHERE prsn_gndr_id = 'MALE')
GROUP BY veh_lic_state_id
ORDER BY crash_count DESC, veh_lic_state_id NULLS FIRST
LIMIT 1
