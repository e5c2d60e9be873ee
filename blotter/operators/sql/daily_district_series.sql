-- uses: star
SELECT full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, dow AS day_of_week, dow >= 5 AS is_weekend, district,
    count(*) AS daily_incidents, CAST(sum(severity_level) // count(*) AS INTEGER) AS avg_severity,
    count(*) FILTER (WHERE arrest) AS daily_arrests, count(*) FILTER (WHERE domestic) AS domestic_incidents
FROM facts WHERE district > 0 GROUP BY full_date, dow, district ORDER BY full_date, district
