-- uses: star
SELECT primary_type, category, count(*) AS incident_count,
    CAST(((20000 * count(*) + (SELECT count(*) FROM facts)) // (2 * (SELECT count(*) FROM facts))) / 100.0 AS DECIMAL(5,2)) AS percent_of_total,
    CAST(sum(severity_level) // count(*) AS INTEGER) AS avg_severity, count(*) FILTER (WHERE arrest) AS arrests_count,
    CAST(((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS arrest_rate
FROM facts GROUP BY 1, 2 ORDER BY incident_count DESC, primary_type LIMIT 10
