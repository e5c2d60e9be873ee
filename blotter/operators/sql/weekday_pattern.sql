-- uses: star
SELECT day_name, dow >= 5 AS is_weekend, count(*) AS incident_count, CAST(sum(severity_level) // count(*) AS INTEGER) AS avg_severity,
    count(*) FILTER (WHERE arrest) AS arrests,
    CAST(((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS arrest_rate
FROM facts GROUP BY day_name, dow ORDER BY dow
