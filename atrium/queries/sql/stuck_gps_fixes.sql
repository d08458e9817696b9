SELECT mall_id, longitude, latitude, count(*) AS visits, count(DISTINCT shop_id) AS shops,
       count(*) / sum(count(*)) OVER (PARTITION BY mall_id) AS share
FROM valid_visits GROUP BY mall_id, longitude, latitude QUALIFY count(DISTINCT shop_id) >= 3
