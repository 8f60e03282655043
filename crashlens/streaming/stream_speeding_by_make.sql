SELECT veh_make_id, count(*) AS speeding_charges, count(DISTINCT crash_id) AS crashes
FROM (SELECT DISTINCT * FROM charges)
LEFT JOIN (SELECT DISTINCT crash_id, unit_nbr, veh_make_id FROM units) USING (crash_id, unit_nbr)
WHERE contains(charge, 'SPEED')
GROUP BY veh_make_id
