WITH variants AS (${code_spelling_variants}),
cells AS (
  SELECT 'primary_person' AS table_name, *
  FROM (SELECT row_number() OVER () AS row_nbr, COLUMNS(*)::TEXT FROM primary_person)
  UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (* EXCLUDE (row_nbr)))
  UNION ALL
  SELECT 'units', *
  FROM (SELECT row_number() OVER () AS row_nbr, COLUMNS(*)::TEXT FROM units)
  UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (* EXCLUDE (row_nbr)))
), repaired AS (
  SELECT DISTINCT table_name, list(coalesce(usual_spelling, spelling) ORDER BY column_name)
  FROM cells
  LEFT JOIN variants USING (table_name, column_name, spelling)
  GROUP BY table_name, row_nbr
)
SELECT
  name AS table_name,
  (SELECT count(*) FROM repaired WHERE repaired.table_name = name) AS rows_stored,
  count(spelling) AS spellings,
  coalesce(sum(row_count), 0)::BIGINT AS values_changed
FROM (VALUES ('primary_person'), ('units')) AS names(name)
LEFT JOIN variants ON variants.table_name = name
GROUP BY name
