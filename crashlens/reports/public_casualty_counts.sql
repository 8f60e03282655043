WITH zipped AS (
  SELECT
    *,
    if(regexp_full_match(drvr_zip, '[0-9]{5}'), drvr_zip, NULL) AS zip,
    prsn_injry_sev_id IN (
      'KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY'
    ) AS is_casualty
  FROM (${grouped_persons})
  QUALIFY row_number() OVER (
    PARTITION BY crash_id, unit_nbr, prsn_nbr
    ORDER BY death_cnt = 1 DESC, is_casualty DESC, zip DESC, age_from DESC, gender DESC
  ) = 1
), step_1 AS (
  SELECT *, count(*) OVER (PARTITION BY zip, age_from, gender) < 10 AS cut_zip FROM zipped
), step_2 AS (
  SELECT
    *, cut_zip AND count(*) OVER (PARTITION BY cut_zip, zip[:3], age_from, gender) < 10 AS no_zip
  FROM step_1
), step_3 AS (
  SELECT *, no_zip AND count(*) OVER (PARTITION BY no_zip, age_from, gender) < 10 AS no_age
  FROM step_2
), step_4 AS (
  SELECT *, no_age AND count(*) OVER (PARTITION BY no_age, gender) < 10 AS no_gender FROM step_3
)
SELECT
  cut_zip::INT + no_zip::INT + no_age::INT + no_gender::INT AS pooled,
  if(no_zip, NULL, if(cut_zip, zip[:3], zip)) AS zip_area,
  if(no_age, NULL, age_from) AS age_from,
  if(no_gender, NULL, gender) AS gender,
  count(*) AS persons,
  count(*) FILTER (is_casualty) AS casualties,
  count(*) FILTER (death_cnt = 1) AS killed
FROM step_4
GROUP BY 1, 2, 3, 4
