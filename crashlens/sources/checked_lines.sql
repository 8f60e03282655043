SELECT
  *,
  CASE
    WHEN len(fields) <> len(types) THEN 'field_count'
    WHEN fields[1] IS NULL THEN 'no_crash_id'
    WHEN len(list_filter(fields, lambda field, i:
      field IS NOT NULL AND types[i] <> 'VARCHAR' AND (
        NOT regexp_full_match(field, '[+-]?[0-9]+')
        OR try_cast(field AS BIGINT) IS NULL
        OR (types[i] = 'INTEGER' AND try_cast(field AS INTEGER) IS NULL)
      )
    )) > 0 THEN 'not_integer'
  END AS reason
FROM (
  SELECT
    *,
    list_transform(
      regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1),
      lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
    ) AS fields
  FROM csv_lines
  JOIN (${declared_columns}) USING (dataset)
  WHERE line_nbr > 1
)
