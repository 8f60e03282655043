SELECT
  death_cnt = 1 AS died,
  true AS intercept,
  (prsn_airbag_id = 'NOT DEPLOYED') IS TRUE AS airbag_not_deployed,
  (prsn_rest_id = 'NONE') IS TRUE AS unbelted,
  (prsn_alc_rslt_id = 'Positive') IS TRUE AS alcohol,
  (prsn_gndr_id = 'MALE') IS TRUE AS male,
  EXISTS (
    FROM units
    WHERE crash_id = p.crash_id AND unit_nbr = p.unit_nbr AND (
      veh_dmag_scl_1_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
      OR veh_dmag_scl_2_id IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    )
  ) AS heavy_damage,
  EXISTS (
    FROM units
    WHERE crash_id = p.crash_id AND unit_nbr = p.unit_nbr
      AND veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
  ) AS two_wheeler
FROM (SELECT DISTINCT * FROM primary_person) p
WHERE contains(prsn_type_id, 'DRIVER') AND death_cnt IS NOT NULL
