WITH held AS (
  SELECT DISTINCT (crash_id, unit_nbr) AS unit, charge
  FROM charges
  WHERE unit_nbr IS NOT NULL AND charge IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY charge) AS unit_count FROM held)
SELECT
  a.charge AS charge_a,
  b.charge AS charge_b,
  count(*) AS units_both,
  a.unit_count AS units_a,
  b.unit_count AS units_b,
  count(*) * (SELECT count(DISTINCT unit) FROM held) / (a.unit_count * b.unit_count) AS lift
FROM counted a
JOIN counted b USING (unit)
WHERE a.charge < b.charge
GROUP BY a.charge, b.charge, a.unit_count, b.unit_count
HAVING count(*) > 1
