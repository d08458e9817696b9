WITH learned AS (
    SELECT (v.longitude - s.longitude) * (v.longitude - s.longitude)
               + (v.latitude - s.latitude) * (v.latitude - s.latitude) AS distance,
           v.longitude, v.latitude, s.longitude AS shop_longitude, s.latitude AS shop_latitude,
           price, mall_shop_num, mall_buy_num, shop_buy_num, category_id_buy_num,
           connected_wifi_buy_num, max_wifi_buy_num
    FROM (
        SELECT *, count(*) OVER (PARTITION BY connected_wifi) AS connected_wifi_buy_num,
               count(*) OVER (PARTITION BY max_wifi1) AS max_wifi_buy_num
        FROM described_visits
    ) v
    JOIN partners p ON p.true_shop_id = v.shop_id
    JOIN shops_by_all_visits s ON s.shop_id = p.shop_id
), lo AS (SELECT min(COLUMNS(*)) FROM learned), hi AS (SELECT max(COLUMNS(*)) FROM learned)
SELECT row_id, shop_id,
       coalesce((p.distance - lo.distance)
           / nullif(hi.distance - lo.distance, 0), 0) AS distance,
       coalesce((p.longitude - lo.longitude)
           / nullif(hi.longitude - lo.longitude, 0), 0) AS longitude,
       coalesce((p.latitude - lo.latitude)
           / nullif(hi.latitude - lo.latitude, 0), 0) AS latitude,
       coalesce((p.shop_longitude - lo.shop_longitude)
           / nullif(hi.shop_longitude - lo.shop_longitude, 0), 0) AS shop_longitude,
       coalesce((p.shop_latitude - lo.shop_latitude)
           / nullif(hi.shop_latitude - lo.shop_latitude, 0), 0) AS shop_latitude,
       coalesce((p.price - lo.price)
           / nullif(hi.price - lo.price, 0), 0) AS price,
       coalesce((p.mall_shop_num - lo.mall_shop_num)
           / nullif(hi.mall_shop_num - lo.mall_shop_num, 0), 0) AS mall_shop_num,
       coalesce((p.mall_buy_num - lo.mall_buy_num)
           / nullif(hi.mall_buy_num - lo.mall_buy_num, 0), 0) AS mall_buy_num,
       coalesce((p.shop_buy_num - lo.shop_buy_num)
           / nullif(hi.shop_buy_num - lo.shop_buy_num, 0), 0) AS shop_buy_num,
       coalesce((p.category_id_buy_num - lo.category_id_buy_num)
           / nullif(hi.category_id_buy_num - lo.category_id_buy_num, 0), 0) AS category_id_buy_num,
       coalesce((p.connected_wifi_buy_num - lo.connected_wifi_buy_num)
           / nullif(hi.connected_wifi_buy_num - lo.connected_wifi_buy_num, 0), 0) AS connected_wifi_buy_num,
       coalesce((p.max_wifi_buy_num - lo.max_wifi_buy_num)
           / nullif(hi.max_wifi_buy_num - lo.max_wifi_buy_num, 0), 0) AS max_wifi_buy_num
FROM scoring_pairs p, lo, hi
