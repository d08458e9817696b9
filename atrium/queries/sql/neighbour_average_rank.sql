SELECT * EXCLUDE (place), avg(place) OVER (PARTITION BY shop_id, distance) AS avg_rank
FROM (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY distance) AS place FROM shop_distances)
