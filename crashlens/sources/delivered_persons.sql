SELECT DISTINCT
  fields[1]::BIGINT AS crash_id,
  fields[2]::INT AS unit_nbr,
  fields[3]::INT AS prsn_nbr,
  fields[4] AS prsn_type_id,
  fields[5] AS prsn_injry_sev_id,
  fields[6]::INT AS prsn_age,
  fields[7] AS prsn_ethnicity_id,
  fields[8] AS prsn_gndr_id,
  fields[9] AS prsn_rest_id,
  fields[10] AS prsn_airbag_id,
  fields[11] AS prsn_alc_rslt_id,
  fields[12]::INT AS death_cnt,
  fields[13] AS drvr_lic_type_id,
  fields[14] AS drvr_lic_cls_id,
  fields[15] AS drvr_zip
FROM (${checked_lines})
WHERE dataset = 'primary_person' AND reason IS NULL
