-- uses: clean
SELECT metric, value FROM (
    SELECT 0 AS o, 'Total Incidents' AS metric, CAST(count(*) AS VARCHAR) AS value FROM clean_flags
    UNION ALL SELECT 1, 'Date Range', strftime(min(date), '%Y-%m-%d') || ' to ' || strftime(max(date), '%Y-%m-%d') FROM clean_flags
    UNION ALL SELECT 2, 'Arrest Rate', CAST(((2000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 10.0 AS VARCHAR) || '%' FROM clean_flags
    UNION ALL SELECT 3, 'Domestic Violence Rate', CAST(((2000 * count(*) FILTER (WHERE domestic) + count(*)) // (2 * count(*))) / 10.0 AS VARCHAR) || '%' FROM clean_flags
    UNION ALL SELECT 4, 'High Severity Rate', CAST(((2000 * count(*) FILTER (WHERE is_high_severity = 1) + count(*)) // (2 * count(*))) / 10.0 AS VARCHAR) || '%' FROM clean_flags
    UNION ALL SELECT 5, 'Most Common Crime', (SELECT primary_type FROM clean_flags GROUP BY 1 ORDER BY count(*) DESC, primary_type LIMIT 1)
    UNION ALL SELECT 6, 'Peak Hour', (SELECT CAST(hour AS VARCHAR) FROM clean_flags GROUP BY hour ORDER BY count(*) DESC, hour LIMIT 1)
    UNION ALL SELECT 7, 'Peak Day', (SELECT day_name FROM clean_flags GROUP BY 1 ORDER BY count(*) DESC, day_name LIMIT 1)
    UNION ALL SELECT 8, 'Districts Covered', CAST(count(DISTINCT district) AS VARCHAR) FROM clean_flags
    UNION ALL SELECT 9, 'Data Quality Score', CAST(((2000 * (count(date) + count(primary_type) + count(latitude) + count(longitude) + count(district))
        + 5 * count(*)) // (10 * count(*))) / 10.0 AS VARCHAR) || '/100' FROM clean_flags
) ORDER BY o
