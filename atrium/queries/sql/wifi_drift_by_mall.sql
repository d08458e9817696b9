WITH sides AS (
    SELECT mall_id, bssid, visit_readings > 0 AS known, request_readings > 0 AS asked FROM reading_counts
), per_request AS (
    SELECT h.mall_id, bool_or(known) AS any_known, bool_or(known AND bssid = max_wifi) AS strongest_known
    FROM hearings h JOIN sides USING (mall_id, bssid) JOIN described_requests USING (row_id)
    WHERE source = 'request' GROUP BY h.mall_id, row_id
)
SELECT mall_id,
       count(*) FILTER (known AND asked) AS shared_aps,
       count(*) FILTER (NOT asked) AS gone_aps,
       count(*) FILTER (NOT known) AS new_aps,
       count(any_known) AS requests,
       count(*) FILTER (NOT strongest_known) AS unknown_strongest,
       count(*) FILTER (NOT any_known) AS blind_requests
FROM (SELECT * FROM sides UNION ALL BY NAME SELECT * FROM per_request)
GROUP BY mall_id
