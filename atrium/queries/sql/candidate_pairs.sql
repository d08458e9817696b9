SELECT row_id, shop_id, mall_id, distance,
       row_number() OVER (PARTITION BY row_id ORDER BY distance DESC, shop_id)::INT AS rn,
       price, mall_shop_num, mall_buy_num, shop_buy_num, category_id_buy_num,
       connected_wifi_buy_num, max_wifi_buy_num
FROM scoring_pairs
