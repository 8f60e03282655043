WITH all_columns AS (
  SELECT
    dataset, generate_subscripts(names, 1)::INT AS column_position, unnest(names) AS column_name
  FROM (${declared_columns})
),
cells AS (
  SELECT dataset, generate_subscripts(fields, 1)::INT AS column_position, unnest(fields) AS field
  FROM (${checked_lines})
  WHERE len(fields) = len(names)
)
SELECT
  dataset,
  column_position,
  column_name,
  CASE
    WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+'))
      AND count(try_cast(field AS INT)) = count(field) THEN 'int'
    WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+'))
      AND count(try_cast(field AS BIGINT)) = count(field) THEN 'bigint'
    WHEN bool_and(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      THEN 'double'
    ELSE 'string'
  END AS inferred_type
FROM all_columns
LEFT JOIN cells USING (dataset, column_position)
GROUP BY dataset, column_position, column_name
