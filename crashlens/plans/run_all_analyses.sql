WITH new_persons AS MATERIALIZED (${delivered_persons}),
new_units AS MATERIALIZED (${delivered_units}),
new_charges AS MATERIALIZED (${delivered_charges}),
new_damages AS MATERIALIZED (${delivered_damages})
SELECT * FROM (
  WITH primary_person AS (FROM new_persons),
  units AS (FROM new_units),
  charges AS (FROM new_charges),
  damages AS (FROM new_damages)
  ${ten_answers}
)
