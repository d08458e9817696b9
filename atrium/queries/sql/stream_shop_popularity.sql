SELECT shop_id, shop_buy_num, mall_buy_num, category_id_buy_num, max(time_stamp) AS last_visit
FROM valid_visits JOIN shops_by_all_visits USING (shop_id) GROUP BY ALL
