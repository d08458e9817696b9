SELECT source, row_id, user_id, shop_id, time_stamp, (place - 1)::INT AS pos,
       fields[1] AS bssid, try_cast(fields[2] AS INT) AS rssi, fields[3] = 'true' AS connected
FROM (
    SELECT *, string_split(unnest(pieces), '|') AS fields, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT 'visit' AS source, *, string_split(wifi_infos, ';') AS pieces FROM visits
        UNION ALL BY NAME
        SELECT 'request' AS source, *, string_split(wifi_infos, ';') AS pieces FROM requests
    )
)
WHERE len(fields) = 3 AND fields[1] <> '' AND regexp_full_match(fields[2], '-?[0-9]{1,3}')
