WITH placed AS (
    SELECT h.mall_id, bssid, sum((rssi + 100) * s.longitude) / sum(rssi + 100) AS x,
           sum((rssi + 100) * s.latitude) / sum(rssi + 100) AS y
    FROM visit_hearings h JOIN valid_shops s USING (shop_id) WHERE rssi > -100 GROUP BY h.mall_id, bssid
), pieces AS (
    SELECT row_id, mall_id, unnest(string_split(wifi_infos, ';')) AS piece,
           generate_subscripts(string_split(wifi_infos, ';'), 1) AS place
    FROM requests
    WHERE regexp_full_match(wifi_infos || ';', '([^|;]+\|-?[0-9]{1,3}\|[^|;]*;)+')
      AND mall_id IN (SELECT mall_id FROM valid_shops)
), asked AS (
    SELECT row_id, mall_id, split_part(piece, '|', 1) AS bssid,
           arg_max(split_part(piece, '|', 2)::INT, place) + 100 AS strength
    FROM pieces GROUP BY ALL
)
SELECT row_id, count(x) AS aps, sum(strength * x) / sum(strength) FILTER (x IS NOT NULL) AS longitude,
       sum(strength * y) / sum(strength) FILTER (x IS NOT NULL) AS latitude
FROM asked a LEFT JOIN placed p ON p.mall_id = a.mall_id AND p.bssid = a.bssid AND strength > 0
GROUP BY row_id
