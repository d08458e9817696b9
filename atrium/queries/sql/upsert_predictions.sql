WITH sent AS (
    SELECT *, CASE
        WHEN (strftime(try_strptime(time_stamp, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = time_stamp
              AND time_stamp BETWEEN '0001' AND '9999-13' AND length(time_stamp) = 16) IS NOT TRUE
            THEN 'bad_time'
        WHEN (longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90) IS NOT TRUE
            THEN 'bad_position'
        WHEN regexp_full_match(wifi_infos || ';', '([^|;]+\|-?[0-9]{1,3}\|[^|;]*;)+') IS NOT TRUE
            THEN 'bad_scan'
        WHEN (mall_id IN (SELECT mall_id FROM valid_shops)) IS NOT TRUE THEN 'unknown_place'
    END AS fault
    FROM parsed_request_lines WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY file_name DESC, line_no DESC) = 1
), answers AS (
    SELECT r.row_id, s.shop_id,
           (r.longitude - s.longitude) * (r.longitude - s.longitude)
               + (r.latitude - s.latitude) * (r.latitude - s.latitude) AS distance
    FROM sent r LEFT JOIN valid_shops s ON s.mall_id = if(r.fault IS NULL, r.mall_id, NULL)
    QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY distance, s.shop_id) = 1
), stored AS (
    SELECT row_id, shop_id FROM requests LEFT JOIN nearest_to_request USING (row_id)
)
SELECT coalesce(a.row_id, s.row_id) AS row_id, if(a.row_id IS NULL, s.shop_id, a.shop_id) AS shop_id, CASE
    WHEN a.row_id IS NULL THEN 'kept'
    WHEN s.row_id IS NULL THEN 'inserted'
    WHEN a.shop_id IS DISTINCT FROM s.shop_id THEN 'changed'
    ELSE 'confirmed'
END AS action
FROM stored s FULL JOIN answers a ON a.row_id = s.row_id
