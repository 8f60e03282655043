SELECT crash_id, min(crash_id) OVER (PARTITION BY vins) AS first_crash_id, len(vins) AS vehicles
FROM (
  SELECT crash_id, list(DISTINCT vin ORDER BY vin) AS vins
  FROM units
  WHERE length(vin) = 17
  GROUP BY crash_id
)
WHERE len(vins) > 1
QUALIFY crash_id > first_crash_id
