SELECT vin
FROM (SELECT DISTINCT * FROM units)
WHERE veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE') AND vin IS NOT NULL
