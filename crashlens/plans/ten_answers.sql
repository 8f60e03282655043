SELECT 'Analysis1' AS folder, crash_id::TEXT AS value_1, no_of_males_killed::TEXT AS value_2
FROM (${crashes_over_two_males_killed})
UNION ALL
SELECT 'Analysis2', vin, NULL FROM (${two_wheeler_vins})
UNION ALL
SELECT 'Analysis3', veh_make_id, count_vehicles::TEXT FROM (${top_makes_driver_killed_no_airbag})
UNION ALL
SELECT 'Analysis4', no_of_vehicles::TEXT, NULL FROM (${licensed_hit_and_run_vehicles})
UNION ALL
SELECT 'Analysis5', veh_lic_state_id, crash_count::TEXT FROM (${top_state_crashes_with_males})
UNION ALL
SELECT 'Analysis6', veh_make_id, NULL FROM (${makes_third_to_fifth_by_injuries})
UNION ALL
SELECT 'Analysis7', veh_body_styl_id, prsn_ethnicity_id FROM (${top_ethnicity_per_body_style})
UNION ALL
SELECT 'Analysis8', drvr_zip, crash_count::TEXT FROM (${top_zips_alcohol_positive})
UNION ALL
SELECT 'Analysis9', crash_id::TEXT, NULL FROM (${insured_wrecks_marked_no_damage})
UNION ALL
SELECT 'Analysis10', veh_make_id, total_offenses::TEXT FROM (${top_makes_speeding})
