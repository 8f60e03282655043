WITH zips AS (
  SELECT *, sum(positives) OVER () / sum(tested) OVER () AS overall
  FROM (${zip_alcohol_rates})
  WHERE tested > 0
), weighed AS (
  SELECT
    *,
    greatest(
      sum(tested * (positive_rate - overall) ** 2 - overall * (1 - overall)) OVER ()
        / sum(tested) OVER (),
      0
    ) AS spread,
    if(spread = 0, 0, spread / (spread + overall * (1 - overall) / tested)) AS trust
  FROM zips
)
SELECT
  drvr_zip,
  tested,
  positives,
  positive_rate,
  trust * positive_rate + (1 - trust) * overall AS smoothed_rate,
  smoothed_rate - overall > 1.645 * sqrt(spread * (1 - trust)) AS is_hot_spot
FROM weighed
