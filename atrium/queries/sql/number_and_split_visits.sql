SELECT row_id,
       CASE WHEN time_stamp < '2017-08-18' THEN 'history'
            WHEN time_stamp < '2017-08-25' THEN 'train'
            ELSE 'holdout' END AS split,
       user_id, shop_id, time_stamp, longitude, latitude, wifi_infos
FROM valid_visits
