SELECT mall_id, reading.bssid, count(*) AS readings, min(time_stamp) AS first_heard,
       list(time_stamp ORDER BY time_stamp)[20] AS admitted_at, max(time_stamp) AS last_heard
FROM (SELECT mall_id, time_stamp, unnest(scan) AS reading FROM reports)
GROUP BY mall_id, reading.bssid HAVING count(*) >= 20
