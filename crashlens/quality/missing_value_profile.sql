SELECT
  table_name,
  column_name,
  count(cells.column_name) AS row_count,
  count(cells.column_name) - count(cell) AS null_count,
  count(*) FILTER (cell = 'NA') AS na_count,
  count(*) FILTER (cell = 'UNKNOWN') AS unknown_count,
  count(*) FILTER (cell = '') AS empty_count,
  count(DISTINCT cell) AS distinct_values
FROM (SELECT dataset AS table_name, unnest(names) AS column_name FROM (${declared_columns}))
LEFT JOIN (${table_cells}) cells USING (table_name, column_name)
GROUP BY table_name, column_name
