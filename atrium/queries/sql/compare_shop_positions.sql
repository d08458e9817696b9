WITH centroids AS (
    SELECT s.mall_id, s.shop_id,
           coalesce(avg(v.longitude), s.longitude) AS x, coalesce(avg(v.latitude), s.latitude) AS y
    FROM valid_shops s LEFT JOIN valid_visits v ON v.shop_id = s.shop_id AND time_stamp < '2017-08-25'
    GROUP BY s.mall_id, s.shop_id, s.longitude, s.latitude
), by_centroid AS (
    SELECT row_id, mall_id, v.shop_id, c.shop_id AS predicted
    FROM valid_visits v JOIN centroids c USING (mall_id) WHERE time_stamp >= '2017-08-25'
    QUALIFY row_number() OVER (
        PARTITION BY row_id
        ORDER BY (longitude - x) * (longitude - x) + (latitude - y) * (latitude - y), c.shop_id
    ) = 1
)
SELECT mall_id, count(*) AS visits, count(*) FILTER (n.shop_id = c.shop_id) AS listed_hits,
       count(*) FILTER (predicted = c.shop_id) AS centroid_hits
FROM by_centroid c JOIN nearest_to_visit n USING (row_id) GROUP BY mall_id
