WITH usable AS (
  SELECT
    *,
    crash_time > lag(crash_time) OVER (PARTITION BY road_id ORDER BY crash_time) + INTERVAL 1 HOUR
      AS opens
  FROM crash_reports
  WHERE road_id IS NOT NULL AND entered_at BETWEEN crash_time AND crash_time + INTERVAL 336 HOUR
)
SELECT
  road_id,
  min(crash_time) AS first_crash_time,
  max(crash_time) AS last_crash_time,
  count(DISTINCT crash_id) AS crashes
FROM (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY road_id ORDER BY crash_time) AS run
  FROM usable
)
GROUP BY road_id, run
HAVING crashes >= 3
