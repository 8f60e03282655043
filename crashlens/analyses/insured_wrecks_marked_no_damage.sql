SELECT crash_id
FROM (${insured_wreck_crashes})
WHERE crash_id IN (SELECT crash_id FROM damages WHERE contains(damaged_property, 'NO DAMAGE'))
