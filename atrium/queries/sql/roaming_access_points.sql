SELECT bssid, malls, scans, users, top_mall_id, top_mall_scans
FROM (
    SELECT bssid, count(DISTINCT mall_id) AS malls, count(*) AS scans, count(DISTINCT user_id) AS users
    FROM hearings GROUP BY bssid HAVING malls >= 2
) JOIN (
    SELECT bssid, mall_id AS top_mall_id, count(*) AS top_mall_scans FROM hearings GROUP BY bssid, mall_id
    QUALIFY row_number() OVER (PARTITION BY bssid ORDER BY count(*) DESC, mall_id) = 1
) USING (bssid)
