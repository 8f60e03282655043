SELECT
  grouping(veh_lic_state_id, veh_body_styl_id, veh_make_id)::INT AS total_level,
  veh_lic_state_id,
  veh_body_styl_id,
  veh_make_id,
  count(*) AS unit_rows,
  count(DISTINCT crash_id) AS crashes,
  coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injuries,
  coalesce(sum(death_cnt), 0)::BIGINT AS deaths
FROM (SELECT DISTINCT * FROM units)
GROUP BY CUBE (veh_lic_state_id, veh_body_styl_id, veh_make_id)
HAVING count(*) > 0
