WITH known AS (
    SELECT row_id, count(*) OVER (PARTITION BY shop_id) AS shop_visits
    FROM valid_visits WHERE time_stamp < '2017-08-25'
), profiles AS (
    SELECT mall_id, shop_id, bssid, sum(greatest(rssi + 100, 0)) // shop_visits AS profile
    FROM visit_hearings JOIN known USING (row_id) GROUP BY mall_id, shop_id, bssid, shop_visits
), silence AS (
    SELECT mall_id, shop_id, sum(profile * profile) AS gap FROM profiles GROUP BY mall_id, shop_id
), gaps AS (
    SELECT h.row_id, s.shop_id, s.gap + sum(
        pow(greatest(rssi + 100, 0) - coalesce(profile, 0), 2) - pow(coalesce(profile, 0), 2)
    ) AS total
    FROM (SELECT * FROM visit_hearings ANTI JOIN known USING (row_id)) h JOIN silence s USING (mall_id)
    LEFT JOIN profiles p ON p.shop_id = s.shop_id AND p.bssid = h.bssid
    GROUP BY h.row_id, s.shop_id, s.gap
    QUALIFY row_number() OVER (PARTITION BY h.row_id ORDER BY total, s.shop_id) = 1
)
SELECT row_id, mall_id, v.shop_id AS true_shop_id, gaps.shop_id,
       v.shop_id IS NOT DISTINCT FROM gaps.shop_id AS hit
FROM valid_visits v LEFT JOIN gaps USING (row_id) WHERE time_stamp >= '2017-08-25'
