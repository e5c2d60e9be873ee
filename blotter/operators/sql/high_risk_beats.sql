-- uses: star
SELECT district, beat, count(*) AS incident_count, CAST(sum(severity_level) // count(*) AS INTEGER) AS avg_severity,
    count(*) FILTER (WHERE is_high_severity = 1) AS high_severity_crimes, count(*) FILTER (WHERE arrest) AS arrests,
    CAST(((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS arrest_rate
FROM facts WHERE district > 0 AND beat > 0 GROUP BY 1, 2 ORDER BY incident_count DESC, district, beat LIMIT 20
