SELECT mall_id, count(*) AS shop_count, count(DISTINCT category_id) AS category_count,
       string_agg(shop_id, ',' ORDER BY shop_id) AS shop_ids
FROM valid_shops GROUP BY mall_id
