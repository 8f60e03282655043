SELECT
  (SELECT count(*) FROM (${crashes_over_two_males_killed})) AS male_fatality_crashes,
  (SELECT count(DISTINCT vin) FROM (${two_wheeler_vins})) AS two_wheelers,
  (SELECT veh_lic_state_id FROM (${top_state_crashes_with_males})) AS top_state,
  (SELECT count(*) FROM (${insured_wrecks_marked_no_damage})) AS insured_wreck_crashes
