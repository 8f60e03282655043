SELECT crash_id, count(*) AS no_of_males_killed
FROM (SELECT DISTINCT * FROM primary_person)
WHERE prsn_gndr_id = 'MALE' AND death_cnt = 1
GROUP BY crash_id
HAVING count(*) > 2
