WITH unit_rows AS (SELECT DISTINCT * FROM units),
charge_rows AS (SELECT c AS charge_row, * FROM (SELECT DISTINCT * FROM charges) c),
states AS (
  SELECT veh_lic_state_id
  FROM charge_rows JOIN unit_rows USING (crash_id, unit_nbr)
  WHERE veh_lic_state_id IS NOT NULL
  GROUP BY 1 ORDER BY count(DISTINCT charge_row) DESC, 1 LIMIT 25
),
colors AS (
  SELECT veh_color_id FROM unit_rows WHERE veh_color_id IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
)
SELECT veh_make_id, count(DISTINCT charge_row) AS total_offenses
FROM charge_rows
JOIN primary_person USING (crash_id, unit_nbr, prsn_nbr)
JOIN unit_rows USING (crash_id, unit_nbr)
JOIN states USING (veh_lic_state_id)
JOIN colors USING (veh_color_id)
WHERE contains(charge, 'SPEED') AND drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
GROUP BY veh_make_id
ORDER BY total_offenses DESC, veh_make_id NULLS FIRST
LIMIT 5
