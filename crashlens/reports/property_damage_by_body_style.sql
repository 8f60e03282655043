SELECT
  veh_body_styl_id,
  (row_number() OVER (PARTITION BY veh_body_styl_id ORDER BY count(*) DESC, damaged_property))::INT
    AS place,
  damaged_property,
  count(*) AS crash_count
FROM (SELECT DISTINCT crash_id, veh_body_styl_id FROM units)
JOIN (SELECT DISTINCT * FROM damages) USING (crash_id)
WHERE veh_body_styl_id NOT IN ('NA', 'UNKNOWN')
  AND damaged_property <> 'NONE'
  AND NOT contains(damaged_property, 'NO DAMAGE')
GROUP BY veh_body_styl_id, damaged_property
QUALIFY place <= 5
