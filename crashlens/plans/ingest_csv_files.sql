WITH stored(dataset, stored_rows, crashes) AS (
  SELECT 'primary_person', count(*), count(DISTINCT crash_id) FROM (${delivered_persons})
  UNION ALL SELECT 'units', count(*), count(DISTINCT crash_id) FROM (${delivered_units})
  UNION ALL SELECT 'charges', count(*), count(DISTINCT crash_id) FROM (${delivered_charges})
  UNION ALL SELECT 'damages', count(*), count(DISTINCT crash_id) FROM (${delivered_damages})
)
SELECT
  dataset,
  (SELECT count(DISTINCT file_id) FROM csv_lines WHERE dataset = stored.dataset) AS file_count,
  count(line_nbr) AS data_lines,
  count(reason) AS bad_lines,
  count(line_nbr) - count(reason) - stored_rows AS repeated_rows,
  stored_rows,
  crashes
FROM stored
LEFT JOIN (${checked_lines}) USING (dataset)
GROUP BY dataset, stored_rows, crashes
