SELECT crash_id, unit_nbr, unit_deaths, person_deaths
FROM (SELECT crash_id, unit_nbr, max(death_cnt) AS unit_deaths FROM units GROUP BY 1, 2)
FULL JOIN (
  SELECT crash_id, unit_nbr, count(DISTINCT prsn_nbr) FILTER (death_cnt = 1) AS person_deaths
  FROM primary_person GROUP BY 1, 2
) USING (crash_id, unit_nbr)
WHERE unit_nbr IS NOT NULL AND coalesce(unit_deaths, 0) <> coalesce(person_deaths, 0)
