SELECT
  crash_id,
  unit_nbr,
  count(*) AS versions,
  concat_ws(
    ',',
    if(count(DISTINCT [veh_hnr_fl]) > 1, 'veh_hnr_fl', NULL),
    if(count(DISTINCT [veh_lic_state_id]) > 1, 'veh_lic_state_id', NULL),
    if(count(DISTINCT [vin]) > 1, 'vin', NULL),
    if(count(DISTINCT [veh_mod_year]) > 1, 'veh_mod_year', NULL),
    if(count(DISTINCT [veh_color_id]) > 1, 'veh_color_id', NULL),
    if(count(DISTINCT [veh_make_id]) > 1, 'veh_make_id', NULL),
    if(count(DISTINCT [veh_mod_id]) > 1, 'veh_mod_id', NULL),
    if(count(DISTINCT [veh_body_styl_id]) > 1, 'veh_body_styl_id', NULL),
    if(count(DISTINCT [fin_resp_type_id]) > 1, 'fin_resp_type_id', NULL),
    if(count(DISTINCT [veh_dmag_scl_1_id]) > 1, 'veh_dmag_scl_1_id', NULL),
    if(count(DISTINCT [veh_dmag_scl_2_id]) > 1, 'veh_dmag_scl_2_id', NULL),
    if(count(DISTINCT [contrib_factr_1_id]) > 1, 'contrib_factr_1_id', NULL),
    if(count(DISTINCT [contrib_factr_2_id]) > 1, 'contrib_factr_2_id', NULL),
    if(count(DISTINCT [tot_injry_cnt]) > 1, 'tot_injry_cnt', NULL),
    if(count(DISTINCT [death_cnt]) > 1, 'death_cnt', NULL)
  ) AS differing_columns
FROM (SELECT DISTINCT * FROM units)
WHERE unit_nbr IS NOT NULL
GROUP BY crash_id, unit_nbr
HAVING count(*) > 1
