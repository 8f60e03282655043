WITH RECURSIVE placed AS (${placed_crashes}), near AS MATERIALIZED (
  SELECT
    one.crash_id AS a,
    other.crash_id AS b,
    (one.east - other.east) ** 2 + (one.north - other.north) ** 2 AS squared
  FROM placed AS one
  JOIN placed AS other ON other.east BETWEEN one.east - 50 AND one.east + 50
  WHERE squared <= 50 * 50
), cores AS (
  SELECT a AS crash_id FROM near GROUP BY a HAVING count(*) >= 10
), to_cores AS MATERIALIZED (
  SELECT *, a IN (FROM cores) AS is_core FROM near WHERE b IN (FROM cores)
), reached (origin, b) AS (
  SELECT a, a FROM to_cores WHERE is_core GROUP BY a HAVING a = min(b)
  UNION
  SELECT origin, to_cores.b FROM reached JOIN to_cores ON to_cores.a = reached.b
), members AS (
  SELECT a AS crash_id, is_core, spot_id
  FROM to_cores
  JOIN (SELECT b, min(origin) AS spot_id FROM reached GROUP BY b) USING (b)
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY squared, b) = 1
)
SELECT
  spot_id,
  count(*) AS crashes,
  count(*) FILTER (is_core) AS core_crashes,
  count(*) FILTER (crash_id IN (SELECT crash_id FROM units WHERE death_cnt > 0)) AS fatal_crashes,
  avg(east) AS centre_east_m,
  avg(north) AS centre_north_m
FROM members
JOIN placed USING (crash_id)
GROUP BY spot_id
