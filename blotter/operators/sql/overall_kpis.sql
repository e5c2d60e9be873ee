-- uses: star
SELECT count(*) AS total_incidents, count(*) FILTER (WHERE arrest) AS total_arrests,
    CAST(((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS arrest_rate,
    count(*) FILTER (WHERE domestic) AS domestic_incidents, count(*) FILTER (WHERE is_high_severity = 1) AS high_severity_crimes,
    count(DISTINCT full_date) AS days_covered
FROM facts
