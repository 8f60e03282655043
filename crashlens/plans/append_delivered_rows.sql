WITH old_counts(dataset, row_count, crashes) AS (
  SELECT 'primary_person', count(DISTINCT t), count(DISTINCT crash_id) FROM primary_person t
  UNION ALL SELECT 'units', count(DISTINCT t), count(DISTINCT crash_id) FROM units t
  UNION ALL SELECT 'charges', count(DISTINCT t), count(DISTINCT crash_id) FROM charges t
  UNION ALL SELECT 'damages', count(DISTINCT t), count(DISTINCT crash_id) FROM damages t
),
new_counts(dataset, row_count, crashes) AS (
  SELECT 'primary_person', count(*), count(DISTINCT crash_id)
  FROM (FROM primary_person UNION ${delivered_persons})
  UNION ALL
  SELECT 'units', count(*), count(DISTINCT crash_id) FROM (FROM units UNION ${delivered_units})
  UNION ALL
  SELECT 'charges', count(*), count(DISTINCT crash_id)
  FROM (FROM charges UNION ${delivered_charges})
  UNION ALL
  SELECT 'damages', count(*), count(DISTINCT crash_id)
  FROM (FROM damages UNION ${delivered_damages})
)
SELECT
  dataset,
  o.row_count AS rows_before,
  (
    SELECT count(*) FROM (${checked_lines}) WHERE dataset = o.dataset AND reason IS NULL
  ) AS good_lines,
  n.row_count - o.row_count AS rows_added,
  n.row_count AS rows_after,
  n.crashes - o.crashes AS new_crashes
FROM old_counts o
JOIN new_counts n USING (dataset)
