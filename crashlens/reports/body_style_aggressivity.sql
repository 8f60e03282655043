SELECT
  veh_body_styl_id,
  count(*) AS unit_count,
  count(*) FILTER (fatal) AS own_fatal,
  count(*) FILTER (other_fatal) AS other_fatal,
  avg(fatal::INT) AS own_fatal_rate,
  avg(other_fatal::INT) AS other_fatal_rate
FROM (SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id FROM units)
JOIN (${opposed_units}) USING (crash_id, unit_nbr)
WHERE veh_body_styl_id NOT IN ('NA', 'UNKNOWN')
GROUP BY veh_body_styl_id
