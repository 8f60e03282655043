SELECT
  veh_lic_state_id,
  count(DISTINCT crash_id) AS crashes,
  count(DISTINCT crash_id) FILTER (
    crash_id NOT IN (SELECT crash_id FROM primary_person WHERE prsn_gndr_id = 'FEMALE')
  ) AS crashes_without_females
FROM units
GROUP BY veh_lic_state_id
