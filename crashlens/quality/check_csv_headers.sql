SELECT
  file_id,
  dataset,
  found = names AS header_ok,
  coalesce(
    array_to_string(list_filter(names, lambda n: n NOT IN found), ','), ''
  ) AS missing_columns,
  coalesce(
    array_to_string(
      list_filter(found, lambda n, i: n NOT IN names AND list_position(found, n) = i), ','
    ),
    ''
  ) AS extra_columns,
  (SELECT count(*) FROM csv_lines WHERE file_id = headers.file_id AND line_nbr > 1) AS data_lines
FROM (
  SELECT
    *,
    string_split(
      translate(line_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ','
    ) AS found
  FROM csv_lines
  JOIN (${declared_columns}) USING (dataset)
  WHERE line_nbr = 1
) headers
