SELECT dataset, list(column_name) AS names, list(column_type) AS types
FROM (
  SELECT 'primary_person' AS dataset, * FROM (DESCRIBE primary_person)
  UNION ALL SELECT 'units', * FROM (DESCRIBE units)
  UNION ALL SELECT 'charges', * FROM (DESCRIBE charges)
  UNION ALL SELECT 'damages', * FROM (DESCRIBE damages)
)
GROUP BY dataset
