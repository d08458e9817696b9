SELECT kind, bssid, shop_id, count(*) AS visits,
       sum(count(*)) OVER (PARTITION BY kind, bssid)::BIGINT AS ap_visits,
       count(*) / ap_visits AS share
FROM (
    SELECT shop_id, unnest(['connected', 'strongest']) AS kind, unnest([connected_wifi, max_wifi]) AS bssid
    FROM described_visits WHERE day < '2017-08-18'
)
GROUP BY kind, bssid, shop_id
