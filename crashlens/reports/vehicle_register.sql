WITH sightings AS (SELECT DISTINCT * FROM units WHERE length(vin) = 17),
history AS (
  SELECT
    vin,
    count(DISTINCT crash_id) AS crashes,
    count(DISTINCT crash_id) FILTER (veh_hnr_fl = 'Y') AS hit_and_run_crashes
  FROM sightings
  GROUP BY vin
),
makes AS (
  SELECT vin, veh_make_id, count(*) OVER (PARTITION BY vin) AS make_count
  FROM sightings
  WHERE veh_make_id NOT IN ('', 'NA', 'UNKNOWN')
  GROUP BY vin, veh_make_id
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY count(*) DESC, veh_make_id) = 1
)
SELECT history.*, coalesce(make_count, 0) AS make_count, veh_make_id
FROM history
LEFT JOIN makes USING (vin)
