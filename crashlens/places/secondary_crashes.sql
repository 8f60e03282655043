WITH placed AS (${placed_crashes}), pairs AS (
  SELECT
    later.crash_id,
    earlier.crash_id AS primary_crash_id,
    (later.east - earlier.east) ** 2 + (later.north - earlier.north) ** 2 AS squared,
    epoch_us(later.crash_time) - epoch_us(earlier.crash_time) AS delay
  FROM placed AS later
  JOIN placed AS earlier
    ON earlier.crash_time < later.crash_time
    AND earlier.crash_time >= later.crash_time - INTERVAL 120 MINUTE
)
SELECT
  crash_id,
  count(*) OVER (PARTITION BY crash_id) AS earlier_crashes,
  primary_crash_id,
  sqrt(squared) AS distance_m,
  delay / 60e6 AS minutes_after
FROM pairs
WHERE squared <= 2000 * 2000
QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY squared, delay, primary_crash_id) = 1
