SELECT
  drvr_lic_type_id,
  drvr_lic_cls_id,
  count(DISTINCT unit) AS unit_count,
  count(DISTINCT unit) FILTER (veh_hnr_fl = 'Y') AS fled_units,
  count(DISTINCT unit) FILTER (veh_hnr_fl = 'Y' AND c.crash_id IS NULL) AS fled_uncharged,
  fled_units / unit_count AS fled_rate
FROM (SELECT *, (crash_id, unit_nbr) AS unit FROM units)
JOIN primary_person USING (crash_id, unit_nbr)
LEFT JOIN charges c USING (crash_id, unit_nbr)
WHERE contains(prsn_type_id, 'DRIVER')
GROUP BY drvr_lic_type_id, drvr_lic_cls_id
