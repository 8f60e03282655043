WITH unit_rows AS (SELECT DISTINCT * FROM units),
states AS (
  SELECT veh_lic_state_id, count(*) AS state_rows
  FROM unit_rows GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 25
),
colors AS (
  SELECT veh_color_id, count(*) AS color_rows
  FROM unit_rows GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
)
SELECT * FROM unit_rows JOIN states USING (veh_lic_state_id) JOIN colors USING (veh_color_id)
