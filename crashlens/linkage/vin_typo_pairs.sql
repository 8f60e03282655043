WITH vehicles AS (
  SELECT vin, count(DISTINCT crash_id) AS crashes, unnest(range(1, 18))::INT AS differs_at
  FROM units
  WHERE length(vin) = 17
  GROUP BY vin
),
blanked AS (
  SELECT *, left(vin, differs_at - 1) || substr(vin, differs_at + 1) AS others FROM vehicles
)
SELECT a.vin AS vin_a, b.vin AS vin_b, differs_at, a.crashes AS crashes_a, b.crashes AS crashes_b
FROM blanked a
JOIN blanked b USING (differs_at, others)
WHERE a.vin < b.vin
