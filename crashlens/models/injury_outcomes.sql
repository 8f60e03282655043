SELECT
  crash_id,
  unit_nbr,
  prsn_nbr,
  bool_or(prsn_injry_sev_id IN ('KILLED', 'INCAPACITATING INJURY')) AS serious
FROM primary_person
WHERE unit_nbr IS NOT NULL
  AND prsn_nbr IS NOT NULL
  AND prsn_injry_sev_id IN (
    'KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY', 'NOT INJURED'
  )
GROUP BY crash_id, unit_nbr, prsn_nbr
