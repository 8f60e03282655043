SELECT
  kind,
  code,
  count(DISTINCT (crash_id, unit_nbr)) AS unit_count,
  count(DISTINCT (crash_id, unit_nbr)) FILTER (contains(charge, 'SPEED')) AS speeding_units,
  speeding_units / unit_count AS speeding_rate
FROM (
  SELECT crash_id, unit_nbr, 'endorsement' AS kind, drvr_lic_endors_id AS code FROM endorsements
  UNION ALL
  SELECT crash_id, unit_nbr, 'restriction', drvr_lic_restric_id FROM restrictions
)
LEFT JOIN charges USING (crash_id, unit_nbr)
WHERE unit_nbr IS NOT NULL AND code IS NOT NULL
GROUP BY kind, code
