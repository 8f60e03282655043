SELECT
  table_name,
  column_name,
  cell AS spelling,
  first(cell) OVER (
    PARTITION BY table_name, column_name, lower(trim(cell, ' ')) ORDER BY count(*) DESC, cell
  ) AS usual_spelling,
  count(*) AS row_count
FROM (${table_cells})
WHERE table_name IN ('primary_person', 'units')
  AND regexp_full_match(column_name, '.*_(id|fl)')
  AND column_name <> 'crash_id'
  AND cell IS NOT NULL
GROUP BY table_name, column_name, cell
QUALIFY spelling <> usual_spelling
