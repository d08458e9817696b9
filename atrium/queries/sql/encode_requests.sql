WITH vocabulary AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code
    FROM visit_values GROUP BY feature, value
)
SELECT r.row_id, r.feature,
       coalesce(v.code, (SELECT count(*) FROM vocabulary known WHERE known.feature = r.feature)) AS code,
       v.value AS decoded
FROM request_values r LEFT JOIN vocabulary v ON v.feature = r.feature AND v.value = r.value
