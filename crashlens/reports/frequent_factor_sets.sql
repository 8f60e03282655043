WITH RECURSIVE held AS (
  SELECT DISTINCT crash_id, factor
  FROM (SELECT crash_id, unnest([contrib_factr_1_id, contrib_factr_2_id]) AS factor FROM units)
  WHERE factor NOT IN ('', 'NA', 'UNKNOWN')
),
frequent(crash_id, members) AS (
  SELECT DISTINCT crash_id, []::TEXT[] FROM held
  UNION ALL
  SELECT crash_id, list_append(members, factor)
  FROM frequent
  JOIN held USING (crash_id)
  WHERE len(members) = 0 OR factor > members[-1]
  QUALIFY count(*) OVER (PARTITION BY members, factor)
    >= (SELECT greatest(5, count(DISTINCT crash_id) / 1000) FROM held)
)
SELECT
  array_to_string(members, ' + ') AS factors,
  len(members)::INT AS factor_count,
  count(*) AS crashes,
  count(*) FILTER (crash_id IN (SELECT crash_id FROM units WHERE death_cnt > 0)) AS fatal_crashes
FROM frequent
WHERE len(members) > 0
GROUP BY members
