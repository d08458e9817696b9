SELECT r.row_id, r.mall_id AS given_mall_id, s.shop_id, s.mall_id,
       (r.longitude - s.longitude) * (r.longitude - s.longitude)
           + (r.latitude - s.latitude) * (r.latitude - s.latitude) AS distance,
       CASE WHEN (r.mall_id IN (SELECT mall_id FROM valid_shops)) IS NOT TRUE THEN 'unknown'
            WHEN r.mall_id = s.mall_id THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM requests r LEFT JOIN valid_shops s ON true
WHERE r.longitude BETWEEN -180 AND 180 AND r.latitude BETWEEN -90 AND 90
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY distance, s.shop_id) = 1
