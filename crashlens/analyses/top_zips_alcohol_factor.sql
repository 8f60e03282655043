SELECT drvr_zip, count(DISTINCT crash_id) AS crash_count
FROM primary_person
JOIN units USING (crash_id, unit_nbr)
WHERE contains(prsn_type_id, 'DRIVER')
  AND drvr_zip IS NOT NULL
  AND (contains(contrib_factr_1_id, 'ALCOHOL') OR contains(contrib_factr_2_id, 'ALCOHOL'))
  AND veh_body_styl_id IN (${car_styles})
GROUP BY drvr_zip
ORDER BY crash_count DESC, drvr_zip
LIMIT 5
