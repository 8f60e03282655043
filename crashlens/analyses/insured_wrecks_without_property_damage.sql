SELECT crash_id, crash_id IN (SELECT crash_id FROM damages) AS has_entry
FROM (${insured_wreck_crashes})
WHERE crash_id NOT IN (
  SELECT crash_id FROM damages
  WHERE damaged_property <> 'NONE' AND NOT contains(damaged_property, 'NO DAMAGE')
)
