WITH profiles AS (
    SELECT c.mall_id, shop_id, bssid, sum(greatest(rssi + 100, 0)) // c.visits AS profile
    FROM visit_hearings JOIN shop_classes c USING (shop_id) GROUP BY c.mall_id, shop_id, bssid, c.visits
), silence AS (
    SELECT mall_id, shop_id, sum(profile * profile) AS gap FROM profiles GROUP BY mall_id, shop_id
),
-- Start from the gap to a silent scan and correct it for each access point the request hears.
gaps AS (
    SELECT h.row_id, s.shop_id, (s.gap + sum(
        pow(greatest(rssi + 100, 0) - coalesce(profile, 0), 2) - pow(coalesce(profile, 0), 2)
    ))::BIGINT AS total
    FROM hearings h JOIN silence s USING (mall_id)
    LEFT JOIN profiles p ON p.shop_id = s.shop_id AND p.bssid = h.bssid
    WHERE source = 'request' GROUP BY h.row_id, s.shop_id, s.gap
    QUALIFY row_number() OVER (PARTITION BY h.row_id ORDER BY total, s.shop_id) = 1
)
SELECT row_id, shop_id, total AS gap FROM requests LEFT JOIN gaps USING (row_id)
