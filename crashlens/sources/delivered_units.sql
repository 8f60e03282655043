SELECT DISTINCT
  fields[1]::BIGINT AS crash_id,
  fields[2]::INT AS unit_nbr,
  fields[3] AS veh_hnr_fl,
  fields[4] AS veh_lic_state_id,
  fields[5] AS vin,
  fields[6]::INT AS veh_mod_year,
  fields[7] AS veh_color_id,
  fields[8] AS veh_make_id,
  fields[9] AS veh_mod_id,
  fields[10] AS veh_body_styl_id,
  fields[11] AS fin_resp_type_id,
  fields[12] AS veh_dmag_scl_1_id,
  fields[13] AS veh_dmag_scl_2_id,
  fields[14] AS contrib_factr_1_id,
  fields[15] AS contrib_factr_2_id,
  fields[16]::INT AS tot_injry_cnt,
  fields[17]::INT AS death_cnt
FROM (${checked_lines})
WHERE dataset = 'units' AND reason IS NULL
