WITH all_persons AS MATERIALIZED (FROM primary_person UNION ${delivered_persons}),
all_units AS MATERIALIZED (FROM units UNION ${delivered_units}),
all_charges AS MATERIALIZED (FROM charges UNION ${delivered_charges}),
all_damages AS MATERIALIZED (FROM damages UNION ${delivered_damages}),
old_answers AS (${ten_answers}),
new_answers AS (
  WITH primary_person AS (FROM all_persons),
  units AS (FROM all_units),
  charges AS (FROM all_charges),
  damages AS (FROM all_damages)
  ${ten_answers}
)
SELECT
  folder,
  value_1,
  value_2,
  count(*) FILTER (NOT is_new) AS rows_before,
  count(*) FILTER (is_new) AS rows_after
FROM (SELECT *, false AS is_new FROM old_answers UNION ALL SELECT *, true FROM new_answers)
GROUP BY folder, value_1, value_2
HAVING rows_before <> rows_after
