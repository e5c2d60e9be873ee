-- uses: star
SELECT primary_type, year, n AS incident_count, prev AS prev_year_count,
    CAST(sign(n - prev) * ((20000 * abs(n - prev) + prev) // (2 * prev)) / 100.0 AS DECIMAL(10,2)) AS yoy_change_percent
FROM (
    SELECT *, lag(n) OVER (PARTITION BY primary_type ORDER BY year) AS prev
    FROM (SELECT primary_type, CAST(year(full_date) AS INTEGER) AS year, count(*) AS n FROM facts GROUP BY 1, 2)
)
WHERE year = (SELECT max(year(full_date)) FROM facts) AND prev IS NOT NULL
ORDER BY abs(yoy_change_percent) DESC, primary_type
