SELECT row_id, user_id, mall_id, time_stamp, longitude, latitude, wifi_infos, shop_id AS true_shop_id
FROM valid_visits WHERE time_stamp >= '2017-08-25'
