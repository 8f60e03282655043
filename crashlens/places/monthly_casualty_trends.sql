WITH months AS (
  SELECT
    date_trunc('month', crash_time)::DATE AS crash_month,
    veh_lic_state_id,
    count(DISTINCT crash_id) AS crashes,
    coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injuries,
    coalesce(sum(death_cnt), 0)::BIGINT AS deaths
  FROM (SELECT DISTINCT * FROM units)
  LEFT JOIN (${current_reports}) USING (crash_id)
  GROUP BY 1, 2
)
SELECT
  own.*,
  if(
    own.crash_month IS NULL,
    NULL,
    own.crashes
      - coalesce(max(past.crashes) FILTER (past.crash_month = own.crash_month - INTERVAL 1 MONTH), 0)
  ) AS crash_change,
  sum(past.injuries + past.deaths)::BIGINT AS casualties_12m
FROM months AS own
LEFT JOIN months AS past
  ON past.veh_lic_state_id IS NOT DISTINCT FROM own.veh_lic_state_id
  AND past.crash_month BETWEEN own.crash_month - INTERVAL 11 MONTH AND own.crash_month
GROUP BY 1, 2, 3, 4, 5
