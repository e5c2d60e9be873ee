-- uses: star
SELECT CAST(year(full_date) AS INTEGER) AS year, strftime(full_date, '%B') AS month_name, CAST(month(full_date) AS INTEGER) AS month, count(*) AS incident_count,
    count(*) FILTER (WHERE arrest) AS arrests,
    CAST(((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS arrest_rate
FROM facts GROUP BY 1, 2, 3 ORDER BY year, month
