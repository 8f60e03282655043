SELECT veh_body_styl_id, prsn_ethnicity_id
FROM (SELECT DISTINCT * FROM units)
LEFT JOIN (SELECT DISTINCT * FROM primary_person) USING (crash_id, unit_nbr)
WHERE veh_body_styl_id NOT IN ('NA', 'UNKNOWN')
GROUP BY veh_body_styl_id, prsn_ethnicity_id
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY veh_body_styl_id)
