WITH vehicles AS (
  SELECT
    outcome,
    count(*) AS n,
    count(*) FILTER (prsn_rest_id = 'BELTED') AS n1,
    count(*) FILTER (prsn_rest_id = 'BELTED' AND grade <= worst) AS a1,
    count(*) FILTER (prsn_rest_id = 'NONE') AS n0,
    count(*) FILTER (prsn_rest_id = 'NONE' AND grade <= worst) AS a0
  FROM (
    SELECT
      crash_id,
      unit_nbr,
      min(prsn_rest_id) AS prsn_rest_id,
      min(grade) AS grade,
      unnest(['killed', 'seriously_hurt', 'hurt']) AS outcome,
      unnest([1, 2, 4]) AS worst
    FROM (
      SELECT *, list_position(
        ['KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY',
         'NOT INJURED'],
        prsn_injry_sev_id
      ) AS grade
      FROM primary_person
    ) AS graded
    WHERE unit_nbr IS NOT NULL AND graded.grade > 0 AND graded.prsn_rest_id IN ('BELTED', 'NONE')
    GROUP BY crash_id, unit_nbr, prsn_nbr
    HAVING count(DISTINCT graded.prsn_rest_id) = 1
  )
  GROUP BY outcome, crash_id, unit_nbr
  HAVING n1 > 0 AND n0 > 0
), pooled AS (
  SELECT
    outcome,
    count(*) AS vehicles,
    sum(n1)::BIGINT AS belted,
    sum(a1)::BIGINT AS belted_cases,
    sum(n0)::BIGINT AS unbelted,
    sum(a0)::BIGINT AS unbelted_cases,
    sum(a1 * n0 / n) AS r,
    sum(a0 * n1 / n) AS s,
    sum(((a1 + a0) * n1 * n0 - a1 * a0 * n) / (n * n)) AS p
  FROM vehicles
  GROUP BY outcome
)
SELECT
  * EXCLUDE (r, s, p),
  r / nullif(s, 0) AS risk_ratio,
  risk_ratio * exp(-1.96 * sqrt(p / nullif(r * s, 0))) AS ratio_low,
  risk_ratio * exp(1.96 * sqrt(p / nullif(r * s, 0))) AS ratio_high
FROM pooled
