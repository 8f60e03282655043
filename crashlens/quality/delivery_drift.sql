WITH cells AS (
  SELECT false AS is_new, * FROM (${table_cells})
  UNION ALL
  SELECT true, 'primary_person', *
  FROM (SELECT COLUMNS(*)::TEXT FROM (${delivered_persons}))
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
  UNION ALL
  SELECT true, 'units', *
  FROM (SELECT COLUMNS(*)::TEXT FROM (${delivered_units}))
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), counted AS (
  SELECT
    table_name,
    column_name,
    cell,
    count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows
  FROM cells
  WHERE table_name IN ('primary_person', 'units')
    AND regexp_full_match(column_name, '.*_(id|fl)')
    AND column_name <> 'crash_id'
  GROUP BY table_name, column_name, cell
), compared AS (
  SELECT
    *,
    (sum(old_rows) OVER one_column)::BIGINT AS stored_rows,
    (sum(new_rows) OVER one_column)::BIGINT AS delivered_rows,
    new_rows / nullif(delivered_rows, 0) - old_rows / nullif(stored_rows, 0) AS gain
  FROM counted
  WINDOW one_column AS (PARTITION BY table_name, column_name)
)
SELECT
  table_name,
  column_name,
  stored_rows,
  delivered_rows,
  sum(abs(gain)) / 2 AS distance,
  count(*) FILTER (old_rows = 0) AS new_values,
  first(cell ORDER BY gain DESC, cell) FILTER (gain > 0 AND cell IS NOT NULL) AS rising_value
FROM compared
GROUP BY table_name, column_name, stored_rows, delivered_rows
