SELECT 'request' AS source, row_id, user_id, NULL::VARCHAR AS shop_id, mall_id, time_stamp, fault
FROM checked_requests WHERE fault IS NOT NULL
UNION ALL
SELECT 'visit', NULL, user_id, shop_id, NULL, time_stamp, fault
FROM checked_visits WHERE fault IS NOT NULL
UNION ALL
SELECT 'shop', NULL, NULL, shop_id, mall_id, NULL,
       if(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90, 'unknown_place', 'bad_position')
FROM shops ANTI JOIN valid_shops USING (shop_id)
