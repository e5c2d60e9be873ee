-- uses: star
SELECT full_date AS date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%B') AS month_name,
    dow AS day_of_week, strftime(full_date, '%A') AS day_name, dow >= 5 AS is_weekend, district, primary_type AS crime_type,
    category AS crime_category, count(*) AS incident_count, count(*) FILTER (WHERE arrest) AS arrests,
    CAST(sum(severity_level) // count(*) AS INTEGER) AS avg_severity
FROM facts GROUP BY full_date, dow, district, primary_type, category ORDER BY date, district, crime_type
