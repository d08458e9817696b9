SELECT kind, bssid, count(*) - count(file_name) AS stored, count(file_name) AS added, count(*) AS buy_num
FROM (
    SELECT file_name, unnest(['connected', 'strongest']) AS kind, unnest([connected_wifi, max_wifi]) AS bssid
    FROM (SELECT * FROM described_visits UNION ALL BY NAME SELECT * FROM described_deliveries)
)
GROUP BY kind, bssid
