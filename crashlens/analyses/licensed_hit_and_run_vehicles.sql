SELECT count(DISTINCT vin) AS no_of_vehicles
FROM primary_person
JOIN units USING (crash_id, unit_nbr)
WHERE contains(prsn_type_id, 'DRIVER')
  AND veh_hnr_fl = 'Y'
  AND drvr_lic_cls_id IN (
    'CLASS A', 'CLASS B', 'CLASS C', 'CLASS M', 'CLASS A AND M', 'CLASS B AND M', 'CLASS C AND M'
  )
