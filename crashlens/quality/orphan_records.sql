WITH unit_records(table_name, crash_id, unit_nbr) AS (
  SELECT 'primary_person', crash_id, unit_nbr FROM (SELECT DISTINCT * FROM primary_person)
  UNION ALL SELECT 'charges', crash_id, unit_nbr FROM (SELECT DISTINCT * FROM charges)
  UNION ALL SELECT 'endorsements', crash_id, unit_nbr FROM (SELECT DISTINCT * FROM endorsements)
  UNION ALL SELECT 'restrictions', crash_id, unit_nbr FROM (SELECT DISTINCT * FROM restrictions)
),
orphans AS (
  SELECT * FROM unit_records ANTI JOIN units USING (crash_id, unit_nbr)
  UNION ALL
  SELECT 'damages', crash_id, NULL
  FROM (SELECT DISTINCT * FROM damages) ANTI JOIN units USING (crash_id)
)
SELECT *, count(*) AS orphan_rows, crash_id IN (SELECT crash_id FROM units) AS crash_known
FROM orphans
GROUP BY table_name, crash_id, unit_nbr
