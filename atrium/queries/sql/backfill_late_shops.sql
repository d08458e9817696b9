WITH counted AS (
    SELECT s.shop_id, s.mall_id, s.category_id, old.mall_id AS old_mall_id, count(v.shop_id) AS shop_buy_num
    FROM merged_shops s
    LEFT JOIN valid_shops old ON old.shop_id = s.shop_id
    LEFT JOIN checked_visits v ON v.shop_id = s.shop_id AND coalesce(v.fault, 'unknown_place') = 'unknown_place'
    GROUP BY ALL
)
SELECT shop_id, mall_id, old_mall_id, shop_buy_num,
       sum(shop_buy_num) OVER (PARTITION BY mall_id)::BIGINT AS mall_buy_num,
       sum(if(category_id IS NULL, 0, shop_buy_num)) OVER (PARTITION BY category_id)::BIGINT AS category_id_buy_num,
       if(old_mall_id IS NULL, shop_buy_num, 0) AS released,
       if(old_mall_id <> mall_id, shop_buy_num, 0) AS refiled
FROM counted
