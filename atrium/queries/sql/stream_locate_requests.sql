SELECT row_id, coalesce(w.shop_id, n.shop_id) AS shop_id,
       CASE WHEN w.shop_id IS NOT NULL THEN 'wifi'
            WHEN n.shop_id IS NOT NULL THEN 'nearest'
            ELSE 'invalid' END AS rule
FROM (SELECT row_id FROM requests)
LEFT JOIN described_requests USING (row_id)
LEFT JOIN nearest_to_request n USING (row_id)
LEFT JOIN (
    SELECT mall_id, max_wifi, shop_id FROM described_visits GROUP BY mall_id, max_wifi, shop_id
    QUALIFY row_number() OVER (PARTITION BY mall_id, max_wifi ORDER BY count(*) DESC, shop_id) = 1
) w USING (mall_id, max_wifi)
