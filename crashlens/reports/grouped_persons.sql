SELECT DISTINCT
  *,
  if(prsn_age BETWEEN 0 AND 120, least(prsn_age // 10 * 10, 80), NULL) AS age_from,
  if(prsn_gndr_id IN ('MALE', 'FEMALE'), prsn_gndr_id, NULL) AS gender
FROM primary_person
