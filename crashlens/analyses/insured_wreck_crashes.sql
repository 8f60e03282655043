SELECT DISTINCT crash_id
FROM units
WHERE (
    veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
  )
  AND fin_resp_type_id <> 'NA'
  AND (veh_body_styl_id IN (${car_styles}) OR veh_body_styl_id = 'PICKUP')
