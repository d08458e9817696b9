SELECT left(time_stamp, 10) AS day, count(*) - count(file_name) AS stored, count(file_name) AS appended,
       count(*) AS total, count(DISTINCT file_name) AS files
FROM (SELECT * FROM valid_visits UNION ALL BY NAME SELECT * FROM delivered_visits)
GROUP BY day
