WITH thresholds AS (SELECT unnest([1, 5, 10, 20, 50, 100]) AS min_count)
SELECT mall_id, min_count, scans, kept_aps, kept_readings, empty_scans
FROM (
    SELECT mall_id, min_count, count(*) FILTER (readings >= min_count) AS kept_aps,
           sum(if(readings >= min_count, readings, 0))::BIGINT AS kept_readings
    FROM reading_counts, thresholds GROUP BY mall_id, min_count
) JOIN (
    SELECT mall_id, min_count, count(*) AS scans, count(*) FILTER (NOT hears_one) AS empty_scans
    FROM (
        SELECT mall_id, min_count, bool_or(readings >= min_count) AS hears_one
        FROM hearings JOIN reading_counts USING (mall_id, bssid), thresholds
        GROUP BY mall_id, min_count, source, row_id
    ) GROUP BY mall_id, min_count
) USING (mall_id, min_count)
