-- uses: star
SELECT CAST(hour(date) AS INTEGER) AS hour, time_of_day, shift_period, count(*) AS incident_count,
    CAST(sum(severity_level) // count(*) AS INTEGER) AS avg_severity, count(*) FILTER (WHERE arrest) AS arrests
FROM facts GROUP BY 1, 2, 3 ORDER BY hour
