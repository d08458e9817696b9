-- Terms shared by the definitions. A blank line ends a term, and a term uses only earlier ones.
valid_shops AS (
    SELECT * FROM shops
    WHERE mall_id IS NOT NULL AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
)

mall_sizes AS (
    SELECT mall_id, count(*) AS mall_shop_num FROM valid_shops GROUP BY mall_id
)

shop_distances AS (
    SELECT a.mall_id, a.shop_id, b.shop_id AS neighbour_id,
           (a.longitude - b.longitude) * (a.longitude - b.longitude)
               + (a.latitude - b.latitude) * (a.latitude - b.latitude) AS distance
    FROM valid_shops a JOIN valid_shops b USING (mall_id)
)

neighbours AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY distance, neighbour_id)::INT AS rn
    FROM shop_distances WHERE shop_id <> neighbour_id QUALIFY rn <= 229
)

partners AS (
    SELECT shop_id AS true_shop_id, shop_id, 1 AS label FROM valid_shops
    UNION ALL
    SELECT shop_id, neighbour_id, 0 FROM neighbours
)

checked_visits AS (
    SELECT *, CASE
        WHEN (strftime(try_strptime(time_stamp, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = time_stamp
              AND time_stamp BETWEEN '0001' AND '9999-13' AND length(time_stamp) = 16) IS NOT TRUE
            THEN 'bad_time'
        WHEN (longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90) IS NOT TRUE
            THEN 'bad_position'
        WHEN regexp_full_match(wifi_infos || ';', '([^|;]+\|-?[0-9]{1,3}\|[^|;]*;)+') IS NOT TRUE
            THEN 'bad_scan'
        WHEN (shop_id IN (SELECT shop_id FROM valid_shops)) IS NOT TRUE THEN 'unknown_place'
    END AS fault
    FROM visits
)

checked_requests AS (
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
    FROM requests
)

valid_visits AS (
    SELECT row_number() OVER (
               ORDER BY time_stamp, user_id NULLS LAST, shop_id, v.longitude, v.latitude, wifi_infos
           ) - 1 AS row_id,
           v.* EXCLUDE (fault), s.mall_id
    FROM checked_visits v JOIN valid_shops s USING (shop_id) WHERE fault IS NULL
)

valid_requests AS (
    SELECT * EXCLUDE (fault) FROM checked_requests WHERE fault IS NULL
)

described_visits AS (
    SELECT *,
           left(time_stamp, 10) AS day,
           (isodow(try_cast(left(time_stamp, 10) AS DATE)) - 1)::INT AS weekday,
           try_cast(substr(time_stamp, 12, 2) AS INT) AS hour,
           coalesce([r.bssid FOR r IN scan IF r.flag = 'true'][-1], '') AS connected_wifi,
           [r.bssid FOR r IN scan IF r.rssi = list_max([s.rssi FOR s IN scan])][1] AS max_wifi,
           coalesce(fingerprint[1].bssid, 'UK') AS max_wifi1,
           coalesce(fingerprint[2].bssid, 'UK') AS max_wifi2,
           coalesce(fingerprint[3].bssid, 'UK') AS max_wifi3,
           coalesce(fingerprint[4].bssid, 'UK') AS max_wifi4
    FROM (
        SELECT *, list_sort([
            {'weakness': -r.rssi, 'pos': r.pos, 'bssid': r.bssid, 'rssi': r.rssi}
            FOR r IN scan IF NOT list_contains([s.bssid FOR s IN scan[r.pos + 1:]], r.bssid)
        ]) AS fingerprint
        FROM (
            SELECT *, [
                {'pos': pos, 'bssid': split_part(piece, '|', 1),
                 'rssi': try_cast(split_part(piece, '|', 2) AS INT), 'flag': split_part(piece, '|', 3)}
                FOR piece, pos IN string_split(wifi_infos, ';')
            ] AS scan
            FROM valid_visits
        )
    )
)

described_requests AS (
    SELECT *,
           left(time_stamp, 10) AS day,
           (isodow(try_cast(left(time_stamp, 10) AS DATE)) - 1)::INT AS weekday,
           try_cast(substr(time_stamp, 12, 2) AS INT) AS hour,
           coalesce([r.bssid FOR r IN scan IF r.flag = 'true'][-1], '') AS connected_wifi,
           [r.bssid FOR r IN scan IF r.rssi = list_max([s.rssi FOR s IN scan])][1] AS max_wifi,
           coalesce(fingerprint[1].bssid, 'UK') AS max_wifi1,
           coalesce(fingerprint[2].bssid, 'UK') AS max_wifi2,
           coalesce(fingerprint[3].bssid, 'UK') AS max_wifi3,
           coalesce(fingerprint[4].bssid, 'UK') AS max_wifi4
    FROM (
        SELECT *, list_sort([
            {'weakness': -r.rssi, 'pos': r.pos, 'bssid': r.bssid, 'rssi': r.rssi}
            FOR r IN scan IF NOT list_contains([s.bssid FOR s IN scan[r.pos + 1:]], r.bssid)
        ]) AS fingerprint
        FROM (
            SELECT *, [
                {'pos': pos, 'bssid': split_part(piece, '|', 1),
                 'rssi': try_cast(split_part(piece, '|', 2) AS INT), 'flag': split_part(piece, '|', 3)}
                FOR piece, pos IN string_split(wifi_infos, ';')
            ] AS scan
            FROM valid_requests
        )
    )
)

reports AS (
    SELECT 'visit' AS source, * FROM described_visits
    UNION ALL BY NAME
    SELECT 'request' AS source, * FROM described_requests
)

-- One row per report and distinct access point, with the rssi of its last reading.
hearings AS (
    SELECT source, row_id, mall_id, shop_id, user_id, kept.bssid, kept.rssi
    FROM (SELECT *, unnest(fingerprint) AS kept FROM reports)
)

visit_hearings AS (
    SELECT row_id, mall_id, shop_id, kept.bssid, kept.rssi
    FROM (SELECT *, unnest(fingerprint) AS kept FROM described_visits)
)

reading_counts AS (
    SELECT mall_id, reading.bssid,
           count(*) FILTER (source = 'visit') AS visit_readings,
           count(*) FILTER (source = 'request') AS request_readings,
           count(*) AS readings
    FROM (SELECT source, mall_id, unnest(scan) AS reading FROM reports) GROUP BY ALL
)

shop_classes AS (
    SELECT mall_id, shop_id, (row_number() OVER (PARTITION BY mall_id ORDER BY shop_id) - 1)::INT AS label,
           count(*) AS visits, count(*) OVER (PARTITION BY mall_id)::INT AS num_class
    FROM valid_visits GROUP BY mall_id, shop_id
)

shops_by_history AS (
    SELECT s.* REPLACE (if(isfinite(price), price, 0) AS price),
           count(*) OVER (PARTITION BY mall_id) AS mall_shop_num,
           sum(coalesce(n, 0)) OVER (PARTITION BY mall_id)::BIGINT AS mall_buy_num,
           coalesce(n, 0) AS shop_buy_num,
           sum(if(category_id IS NULL, 0, coalesce(n, 0))) OVER (PARTITION BY category_id)::BIGINT
               AS category_id_buy_num
    FROM valid_shops s LEFT JOIN (
        SELECT shop_id, count(*) AS n FROM valid_visits WHERE time_stamp < '2017-08-18' GROUP BY shop_id
    ) USING (shop_id)
)

shops_by_all_visits AS (
    SELECT s.* REPLACE (if(isfinite(price), price, 0) AS price),
           count(*) OVER (PARTITION BY mall_id) AS mall_shop_num,
           sum(coalesce(n, 0)) OVER (PARTITION BY mall_id)::BIGINT AS mall_buy_num,
           coalesce(n, 0) AS shop_buy_num,
           sum(if(category_id IS NULL, 0, coalesce(n, 0))) OVER (PARTITION BY category_id)::BIGINT
               AS category_id_buy_num
    FROM valid_shops s LEFT JOIN (
        SELECT shop_id, count(*) AS n FROM valid_visits GROUP BY shop_id
    ) USING (shop_id)
)

nearest_to_visit AS (
    SELECT r.row_id, s.shop_id,
           (r.longitude - s.longitude) * (r.longitude - s.longitude)
               + (r.latitude - s.latitude) * (r.latitude - s.latitude) AS distance
    FROM valid_visits r JOIN valid_shops s USING (mall_id)
    QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY distance, s.shop_id) = 1
)

nearest_to_request AS (
    SELECT r.row_id, s.shop_id,
           (r.longitude - s.longitude) * (r.longitude - s.longitude)
               + (r.latitude - s.latitude) * (r.latitude - s.latitude) AS distance
    FROM valid_requests r JOIN valid_shops s USING (mall_id)
    QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY distance, s.shop_id) = 1
)

-- The held-out visits, each with the shop that the Wi-Fi vote over the earlier ones names.
voted_holdout AS (
    SELECT v.mall_id, v.day, v.shop_id, w.shop_id IS NULL AS fell_back,
           coalesce(w.shop_id, n.shop_id) AS predicted
    FROM described_visits v JOIN nearest_to_visit n USING (row_id) LEFT JOIN (
        SELECT mall_id, max_wifi, shop_id FROM described_visits WHERE day < '2017-08-25'
        GROUP BY mall_id, max_wifi, shop_id
        QUALIFY row_number() OVER (PARTITION BY mall_id, max_wifi ORDER BY count(*) DESC, shop_id) = 1
    ) w USING (mall_id, max_wifi)
    WHERE v.day >= '2017-08-25'
)

visit_values AS (
    SELECT row_id,
           unnest(['connected_wifi', 'max_wifi1', 'max_wifi2', 'max_wifi3', 'max_wifi4',
                   'weekday', 'hour']) AS feature,
           unnest([connected_wifi, max_wifi1, max_wifi2, max_wifi3, max_wifi4,
                   weekday::VARCHAR, hour::VARCHAR]) AS value
    FROM described_visits
)

request_values AS (
    SELECT row_id,
           unnest(['connected_wifi', 'max_wifi1', 'max_wifi2', 'max_wifi3', 'max_wifi4',
                   'weekday', 'hour']) AS feature,
           unnest([connected_wifi, max_wifi1, max_wifi2, max_wifi3, max_wifi4,
                   weekday::VARCHAR, hour::VARCHAR]) AS value
    FROM described_requests
)

scoring_pairs AS (
    SELECT r.row_id, s.shop_id, s.mall_id,
           (r.longitude - s.longitude) * (r.longitude - s.longitude)
               + (r.latitude - s.latitude) * (r.latitude - s.latitude) AS distance,
           r.longitude, r.latitude, s.longitude AS shop_longitude, s.latitude AS shop_latitude,
           price, mall_shop_num, mall_buy_num, shop_buy_num, category_id_buy_num,
           (SELECT count(*) FROM described_visits v WHERE v.connected_wifi = r.connected_wifi)
               AS connected_wifi_buy_num,
           (SELECT count(*) FROM described_visits v WHERE v.max_wifi1 = r.max_wifi1) AS max_wifi_buy_num
    FROM described_requests r JOIN shops_by_all_visits s USING (mall_id)
)

parsed_shop_lines AS (
    SELECT file_name, line_no, status,
           if(status = 'ok', nullif(fields[1], ''), NULL) AS shop_id,
           if(status = 'ok', nullif(fields[2], ''), NULL) AS category_id,
           if(status = 'ok', nullif(fields[3], ''), NULL)::DOUBLE AS longitude,
           if(status = 'ok', nullif(fields[4], ''), NULL)::DOUBLE AS latitude,
           if(status = 'ok', nullif(fields[5], ''), NULL)::DOUBLE AS price,
           if(status = 'ok', nullif(fields[6], ''), NULL) AS mall_id
    FROM (
        SELECT *, CASE
            WHEN file_name NOT IN (
                SELECT file_name FROM shop_lines
                WHERE line_no = 1
                  AND line = 'shop_id,category_id,longitude,latitude,price,mall_id'
            ) THEN 'bad_header'
            WHEN regexp_full_match(line || ',', '(("[^"]*"|[^,"]*),)+')
                 AND len(fields) = 6
                 AND fields[1] <> ''
                 AND regexp_full_match(fields[3], '(-?[0-9]+(\.[0-9]+)?)?')
                 AND regexp_full_match(fields[4], '(-?[0-9]+(\.[0-9]+)?)?')
                 AND regexp_full_match(fields[5], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'ok'
            ELSE 'bad_line'
        END AS status
        FROM (
            SELECT *, [
                trim(field[:-2], '"') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,"]*),')
            ] AS fields
            FROM shop_lines WHERE line_no <> 1
        )
    )
)

parsed_visit_lines AS (
    SELECT file_name, line_no, status,
           if(status = 'ok', nullif(fields[1], ''), NULL) AS user_id,
           if(status = 'ok', nullif(fields[2], ''), NULL) AS shop_id,
           if(status = 'ok', nullif(fields[3], ''), NULL) AS time_stamp,
           if(status = 'ok', nullif(fields[4], ''), NULL)::DOUBLE AS longitude,
           if(status = 'ok', nullif(fields[5], ''), NULL)::DOUBLE AS latitude,
           if(status = 'ok', nullif(fields[6], ''), NULL) AS wifi_infos
    FROM (
        SELECT *, CASE
            WHEN file_name NOT IN (
                SELECT file_name FROM visit_lines
                WHERE line_no = 1
                  AND line = 'user_id,shop_id,time_stamp,longitude,latitude,wifi_infos'
            ) THEN 'bad_header'
            WHEN regexp_full_match(line || ',', '(("[^"]*"|[^,"]*),)+')
                 AND len(fields) = 6
                 AND regexp_full_match(fields[4], '(-?[0-9]+(\.[0-9]+)?)?')
                 AND regexp_full_match(fields[5], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'ok'
            ELSE 'bad_line'
        END AS status
        FROM (
            SELECT *, [
                trim(field[:-2], '"') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,"]*),')
            ] AS fields
            FROM visit_lines WHERE line_no <> 1
        )
    )
)

parsed_request_lines AS (
    SELECT file_name, line_no, status,
           if(status = 'ok', nullif(fields[1], ''), NULL)::BIGINT AS row_id,
           if(status = 'ok', nullif(fields[2], ''), NULL) AS user_id,
           if(status = 'ok', nullif(fields[3], ''), NULL) AS mall_id,
           if(status = 'ok', nullif(fields[4], ''), NULL) AS time_stamp,
           if(status = 'ok', nullif(fields[5], ''), NULL)::DOUBLE AS longitude,
           if(status = 'ok', nullif(fields[6], ''), NULL)::DOUBLE AS latitude,
           if(status = 'ok', nullif(fields[7], ''), NULL) AS wifi_infos
    FROM (
        SELECT *, CASE
            WHEN file_name NOT IN (
                SELECT file_name FROM request_lines
                WHERE line_no = 1
                  AND line = 'row_id,user_id,mall_id,time_stamp,longitude,latitude,wifi_infos'
            ) THEN 'bad_header'
            WHEN regexp_full_match(line || ',', '(("[^"]*"|[^,"]*),)+')
                 AND len(fields) = 7
                 AND regexp_full_match(fields[1], '[0-9]{1,18}')
                 AND regexp_full_match(fields[5], '(-?[0-9]+(\.[0-9]+)?)?')
                 AND regexp_full_match(fields[6], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'ok'
            ELSE 'bad_line'
        END AS status
        FROM (
            SELECT *, [
                trim(field[:-2], '"') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,"]*),')
            ] AS fields
            FROM request_lines WHERE line_no <> 1
        )
    )
)

merged_shops AS (
    SELECT shop_id, category_id, longitude, latitude, price, mall_id
    FROM (SELECT * FROM valid_shops UNION ALL BY NAME SELECT * FROM parsed_shop_lines)
    WHERE mall_id IS NOT NULL AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
)

delivered_visits AS (
    SELECT *, CASE
        WHEN (strftime(try_strptime(time_stamp, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = time_stamp
              AND time_stamp BETWEEN '0001' AND '9999-13' AND length(time_stamp) = 16) IS NOT TRUE
            THEN 'bad_time'
        WHEN (longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90) IS NOT TRUE
            THEN 'bad_position'
        WHEN regexp_full_match(wifi_infos || ';', '([^|;]+\|-?[0-9]{1,3}\|[^|;]*;)+') IS NOT TRUE
            THEN 'bad_scan'
        WHEN (shop_id IN (SELECT shop_id FROM valid_shops)) IS NOT TRUE THEN 'unknown_place'
    END AS fault
    FROM parsed_visit_lines WHERE status = 'ok' AND fault IS NULL
)

described_deliveries AS (
    SELECT *,
           left(time_stamp, 10) AS day,
           (isodow(try_cast(left(time_stamp, 10) AS DATE)) - 1)::INT AS weekday,
           try_cast(substr(time_stamp, 12, 2) AS INT) AS hour,
           coalesce([r.bssid FOR r IN scan IF r.flag = 'true'][-1], '') AS connected_wifi,
           [r.bssid FOR r IN scan IF r.rssi = list_max([s.rssi FOR s IN scan])][1] AS max_wifi,
           coalesce(fingerprint[1].bssid, 'UK') AS max_wifi1,
           coalesce(fingerprint[2].bssid, 'UK') AS max_wifi2,
           coalesce(fingerprint[3].bssid, 'UK') AS max_wifi3,
           coalesce(fingerprint[4].bssid, 'UK') AS max_wifi4
    FROM (
        SELECT *, list_sort([
            {'weakness': -r.rssi, 'pos': r.pos, 'bssid': r.bssid, 'rssi': r.rssi}
            FOR r IN scan IF NOT list_contains([s.bssid FOR s IN scan[r.pos + 1:]], r.bssid)
        ]) AS fingerprint
        FROM (
            SELECT *, [
                {'pos': pos, 'bssid': split_part(piece, '|', 1),
                 'rssi': try_cast(split_part(piece, '|', 2) AS INT), 'flag': split_part(piece, '|', 3)}
                FOR piece, pos IN string_split(wifi_infos, ';')
            ] AS scan
            FROM delivered_visits
        )
    )
)
