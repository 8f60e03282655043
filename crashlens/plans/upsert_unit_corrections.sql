WITH latest_lines AS MATERIALIZED (
  SELECT file_id, line_nbr, dataset, delivered_at, line_text
  FROM (${checked_lines})
  WHERE dataset = 'units' AND reason IS NULL AND fields[2] IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY fields[1]::BIGINT, fields[2]::INT
    ORDER BY delivered_at DESC, file_id DESC, line_nbr DESC
  )
),
corrections AS (WITH csv_lines AS (FROM latest_lines) ${delivered_units})
SELECT DISTINCT *, 'kept' AS outcome FROM units ANTI JOIN corrections USING (crash_id, unit_nbr)
UNION ALL
SELECT *, 'replaced' FROM corrections SEMI JOIN units USING (crash_id, unit_nbr)
UNION ALL
SELECT *, 'inserted' FROM corrections ANTI JOIN units USING (crash_id, unit_nbr)
