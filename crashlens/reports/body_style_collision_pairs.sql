WITH styled AS (
  SELECT DISTINCT crash_id, unit_nbr, veh_body_styl_id AS style
  FROM units
  WHERE veh_body_styl_id NOT IN ('NA', 'UNKNOWN')
),
meetings AS (
  SELECT DISTINCT crash_id, a.style AS style_a, b.style AS style_b
  FROM styled a
  JOIN styled b USING (crash_id)
  WHERE a.unit_nbr <> b.unit_nbr AND a.style <= b.style
)
SELECT
  style_a,
  style_b,
  count(*) AS crashes,
  count(*) FILTER (crash_id IN (SELECT crash_id FROM units WHERE death_cnt > 0)) AS fatal_crashes
FROM meetings
GROUP BY style_a, style_b
