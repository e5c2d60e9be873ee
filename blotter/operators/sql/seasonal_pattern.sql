-- uses: star
SELECT primary_type, quarter, avg(n) AS avg_incidents_per_cell FROM (
    SELECT primary_type, crime_type_key, full_date, CAST(quarter(full_date) AS INTEGER) AS quarter, count(*) AS n
    FROM facts WHERE primary_type IN (SELECT primary_type FROM facts GROUP BY 1 ORDER BY count(*) DESC, primary_type LIMIT 5)
    GROUP BY 1, 2, 3, 4
) GROUP BY 1, 2 ORDER BY primary_type, quarter
