SELECT
  *,
  injuries + deaths AS casualties,
  dense_rank() OVER (ORDER BY injuries + deaths DESC) AS casualty_rank
FROM (
  SELECT
    veh_make_id,
    coalesce(sum(tot_injry_cnt), 0)::BIGINT AS injuries,
    coalesce(sum(death_cnt), 0)::BIGINT AS deaths
  FROM (SELECT DISTINCT * FROM units)
  WHERE veh_make_id <> 'NA'
  GROUP BY veh_make_id
)
