WITH copies(table_name, crash_id, copies) AS (
  SELECT 'primary_person', crash_id, count(*) FROM primary_person t GROUP BY crash_id, t
  UNION ALL SELECT 'units', crash_id, count(*) FROM units t GROUP BY crash_id, t
  UNION ALL SELECT 'charges', crash_id, count(*) FROM charges t GROUP BY crash_id, t
  UNION ALL SELECT 'damages', crash_id, count(*) FROM damages t GROUP BY crash_id, t
  UNION ALL SELECT 'endorsements', crash_id, count(*) FROM endorsements t GROUP BY crash_id, t
  UNION ALL SELECT 'restrictions', crash_id, count(*) FROM restrictions t GROUP BY crash_id, t
)
SELECT
  table_name,
  coalesce(sum(copies), 0)::BIGINT AS rows_read,
  count(copies) AS rows_kept,
  count(*) FILTER (copies > 1) AS rows_with_copies,
  count(DISTINCT crash_id) AS crashes
FROM unnest(['primary_person', 'units', 'charges', 'damages', 'endorsements', 'restrictions'])
  AS names(table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
