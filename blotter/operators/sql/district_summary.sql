-- uses: star
SELECT district, count(*) AS total_incidents, count(*) FILTER (WHERE arrest) AS arrests,
    CAST(((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS arrest_rate,
    CAST(sum(severity_level) // count(*) AS INTEGER) AS avg_severity, count(*) FILTER (WHERE domestic) AS domestic_cases
FROM facts WHERE district > 0 GROUP BY district ORDER BY total_incidents DESC, district
