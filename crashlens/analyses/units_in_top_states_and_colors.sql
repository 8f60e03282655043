SELECT crash_id, unit_nbr, vin, veh_lic_state_id, veh_color_id, state_rows, color_rows
FROM (${common_units})
