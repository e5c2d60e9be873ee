-- uses: star
SELECT CAST(hour(date) AS INTEGER) AS hour, time_of_day, location_category, category AS crime_category, count(*) AS incident_count,
    CAST(sum(severity_level) // count(*) AS INTEGER) AS avg_severity
FROM facts GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10 ORDER BY hour, location_category, crime_category
