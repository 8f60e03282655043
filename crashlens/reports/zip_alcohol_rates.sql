SELECT
  *,
  positives / nullif(tested, 0) AS positive_rate,
  positive_rate / (nullif(sum(positives) OVER (), 0) / sum(tested) OVER ()) AS rate_ratio
FROM (
  SELECT
    drvr_zip,
    count(*) AS drivers,
    count(*) FILTER (prsn_alc_rslt_id IN ('Positive', 'Negative')) AS tested,
    count(*) FILTER (prsn_alc_rslt_id = 'Positive') AS positives
  FROM (SELECT DISTINCT * FROM primary_person)
  WHERE contains(prsn_type_id, 'DRIVER') AND drvr_zip IS NOT NULL
  GROUP BY drvr_zip
)
