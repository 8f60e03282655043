SELECT
  drvr_zip,
  count(*) AS drivers,
  count(*) FILTER (prsn_alc_rslt_id = 'Positive') / count(*) AS alcohol_rate,
  count(speeders.crash_id) / count(*) AS speeding_rate,
  count(fled.crash_id) / count(*) AS fled_rate
FROM (SELECT DISTINCT * FROM primary_person)
LEFT JOIN (SELECT DISTINCT crash_id, unit_nbr FROM charges WHERE contains(charge, 'SPEED')) speeders
  USING (crash_id, unit_nbr)
LEFT JOIN (SELECT DISTINCT crash_id, unit_nbr FROM units WHERE veh_hnr_fl = 'Y') fled
  USING (crash_id, unit_nbr)
WHERE contains(prsn_type_id, 'DRIVER') AND regexp_full_match(drvr_zip, '[0-9]{5}')
GROUP BY drvr_zip
HAVING count(*) >= 20
