-- uses: star
SELECT CAST(id AS VARCHAR) AS incident_id, full_date, time_of_day, left(primary_type, 100) AS primary_type, district
FROM facts ORDER BY full_date DESC, id DESC LIMIT 5
