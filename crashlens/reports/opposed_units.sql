WITH numbered AS (
  SELECT
    crash_id,
    unit_nbr,
    count(*) FILTER (contrib_factr_1_id NOT IN ('', 'NA', 'UNKNOWN')) > 0 AS blamed,
    count(*) FILTER (death_cnt > 0) > 0 AS fatal,
    count(*) OVER (PARTITION BY crash_id) AS unit_count
  FROM units
  WHERE unit_nbr IS NOT NULL
  GROUP BY crash_id, unit_nbr
)
SELECT a.*, b.blamed AS other_blamed, b.fatal AS other_fatal
FROM numbered a
JOIN numbered b ON a.crash_id = b.crash_id AND a.unit_nbr <> b.unit_nbr
WHERE a.unit_count = 2 AND b.unit_count = 2
