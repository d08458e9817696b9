WITH homes AS (
    SELECT bssid, mall_id FROM visit_hearings GROUP BY bssid, mall_id
    QUALIFY row_number() OVER (PARTITION BY bssid ORDER BY count(*) DESC, mall_id) = 1
), asked AS (
    SELECT DISTINCT row_id, mall_id AS given_mall_id,
           split_part(unnest(string_split(wifi_infos, ';')), '|', 1) AS bssid
    FROM checked_requests WHERE fault = 'unknown_place'
)
SELECT row_id, given_mall_id, mall_id, count(mall_id) AS votes
FROM asked LEFT JOIN homes USING (bssid) GROUP BY row_id, given_mall_id, mall_id
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, mall_id) = 1
