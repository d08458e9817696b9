SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code
FROM (SELECT feature, value FROM visit_values UNION SELECT feature, value FROM request_values)
