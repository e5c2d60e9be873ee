-- uses: star
SELECT location_category, count(*) AS incident_count,
    CAST(((20000 * count(*) + (SELECT count(*) FROM facts)) // (2 * (SELECT count(*) FROM facts))) / 100.0 AS DECIMAL(5,2)) AS percent_of_total,
    CAST(sum(severity_level) // count(*) AS INTEGER) AS avg_severity, count(*) FILTER (WHERE arrest) AS arrests
FROM facts GROUP BY 1 ORDER BY incident_count DESC, location_category
