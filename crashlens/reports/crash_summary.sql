WITH by_units AS (
  SELECT crash_id, count(DISTINCT unit_nbr) AS unit_count, bool_or(veh_hnr_fl = 'Y') AS fled
  FROM units GROUP BY crash_id
),
by_persons AS (
  SELECT
    crash_id,
    count(*) AS person_rows,
    count(*) FILTER (death_cnt = 1) AS killed,
    count(*) FILTER (prsn_injry_sev_id IN (
      'KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY'
    )) AS casualties,
    bool_or(prsn_alc_rslt_id = 'Positive') AS alcohol
  FROM (SELECT DISTINCT * FROM primary_person) GROUP BY crash_id
),
by_charges AS (
  SELECT crash_id, count(*) AS charge_rows, bool_or(contains(charge, 'SPEED')) AS speeding
  FROM (SELECT DISTINCT * FROM charges) GROUP BY crash_id
),
by_damages AS (
  SELECT crash_id, count(*) AS damage_rows FROM (SELECT DISTINCT * FROM damages) GROUP BY crash_id
)
SELECT
  crash_id,
  coalesce(unit_count, 0) AS unit_count,
  coalesce(person_rows, 0) AS person_rows,
  coalesce(killed, 0) AS killed,
  coalesce(casualties, 0) AS casualties,
  coalesce(charge_rows, 0) AS charge_rows,
  coalesce(damage_rows, 0) AS damage_rows,
  alcohol IS TRUE AS any_alcohol,
  speeding IS TRUE AS any_speeding,
  fled IS TRUE AS any_hit_and_run
FROM by_units
FULL JOIN by_persons USING (crash_id)
FULL JOIN by_charges USING (crash_id)
FULL JOIN by_damages USING (crash_id)
