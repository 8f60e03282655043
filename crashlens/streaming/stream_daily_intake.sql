SELECT
  delivered_at::DATE AS delivery_day,
  dataset,
  count(*) FILTER (line_nbr = 1) AS file_count,
  count(*) FILTER (line_nbr > 1) AS data_lines,
  count(reason) AS bad_lines
FROM csv_lines
LEFT JOIN (SELECT file_id, line_nbr, reason FROM (${checked_lines})) USING (file_id, line_nbr)
WHERE dataset IN ('primary_person', 'units', 'charges', 'damages')
GROUP BY delivery_day, dataset
