WITH labelled AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (
        SELECT 'stored' AS role, shop_id, wifi_infos FROM valid_visits
        UNION ALL
        SELECT if(time_stamp < '2017-09-05', 'added', 'tested'), shop_id, wifi_infos FROM delivered_visits
    ) JOIN (SELECT shop_id, mall_id FROM valid_shops) USING (shop_id)
), strengths AS (
    SELECT id, split_part(piece, '|', 1) AS bssid,
           greatest(arg_max(split_part(piece, '|', 2)::INT, place) + 100, 0) AS strength
    FROM (
        SELECT id, unnest(string_split(wifi_infos, ';')) AS piece,
               generate_subscripts(string_split(wifi_infos, ';'), 1) AS place
        FROM labelled
    ) GROUP BY id, bssid
), learned AS (
    SELECT edition, mall_id, shop_id, id, count(*) OVER (PARTITION BY edition, shop_id) AS times
    FROM labelled JOIN (VALUES ('old', 'stored'), ('new', 'stored'), ('new', 'added')) e(edition, role) USING (role)
), profiles AS (
    SELECT edition, mall_id, shop_id, bssid, sum(strength) // times AS profile
    FROM learned JOIN strengths USING (id) GROUP BY edition, mall_id, shop_id, bssid, times
), silence AS (
    SELECT edition, mall_id, shop_id, sum(profile * profile) AS gap FROM profiles GROUP BY ALL
), answers AS (
    SELECT t.mall_id, s.edition, s.shop_id = t.shop_id AS hit
    FROM labelled t JOIN strengths h USING (id) JOIN silence s USING (mall_id)
    LEFT JOIN profiles p ON p.edition = s.edition AND p.shop_id = s.shop_id AND p.bssid = h.bssid
    WHERE role = 'tested' GROUP BY id, t.mall_id, t.shop_id, s.edition, s.shop_id, s.gap
    QUALIFY row_number() OVER (
        PARTITION BY id, s.edition ORDER BY s.gap + sum(strength * (strength - 2 * coalesce(profile, 0))), s.shop_id
    ) = 1
), figures AS (
    SELECT mall_id,
           (SELECT count(*) FROM labelled WHERE mall_id = m.mall_id AND role = 'added') AS added,
           (SELECT count(*) FROM labelled WHERE mall_id = m.mall_id AND role = 'tested') AS tested,
           (SELECT count(*) FROM answers WHERE mall_id = m.mall_id AND hit AND edition = 'old') AS old_hits,
           (SELECT count(*) FROM answers WHERE mall_id = m.mall_id AND hit AND edition = 'new') AS new_hits
    FROM mall_sizes m
)
SELECT *, new_hits > old_hits AS promoted FROM figures
