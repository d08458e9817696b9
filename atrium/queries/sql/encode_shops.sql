SELECT shop_id,
       dense_rank() OVER (ORDER BY shop_id) - 1 AS shop_code,
       dense_rank() OVER (ORDER BY mall_id) - 1 AS mall_code,
       dense_rank() OVER (ORDER BY category_id NULLS LAST) - 1 AS category_code
FROM valid_shops
