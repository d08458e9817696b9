SELECT s.shop_id, count(v.row_id) AS visits,
       coalesce(avg(v.longitude), s.longitude) AS longitude_mean,
       coalesce(avg(v.latitude), s.latitude) AS latitude_mean
FROM valid_shops s LEFT JOIN valid_visits v USING (shop_id)
GROUP BY s.shop_id, s.longitude, s.latitude
