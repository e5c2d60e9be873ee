-- uses: star
SELECT primary_type, time_of_day, count(*) AS total_incidents, count(*) FILTER (WHERE arrest) AS arrests,
    CAST(((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS arrest_rate
FROM facts
WHERE primary_type IN (SELECT primary_type FROM facts GROUP BY 1 ORDER BY count(*) DESC, primary_type LIMIT 10)
GROUP BY 1, 2 HAVING count(*) >= 100 ORDER BY primary_type, time_of_day
