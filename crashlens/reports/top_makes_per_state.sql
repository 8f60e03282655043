SELECT
  veh_lic_state_id,
  veh_make_id,
  count(DISTINCT crash_id) AS crash_count,
  dense_rank() OVER (PARTITION BY veh_lic_state_id ORDER BY crash_count DESC) AS make_rank
FROM units
WHERE veh_lic_state_id <> 'NA' AND veh_make_id <> 'NA'
GROUP BY veh_lic_state_id, veh_make_id
QUALIFY make_rank <= 3
