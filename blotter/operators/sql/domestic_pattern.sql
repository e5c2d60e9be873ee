-- uses: star
SELECT primary_type, day_name, time_of_day, n AS domestic_incidents,
    CAST(((20000 * n + t) // (2 * t)) / 100.0 AS DECIMAL(5,2)) AS percent_of_crime_type, arrests
FROM (
    SELECT primary_type, day_name, dow, time_of_day, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests,
        sum(count(*)) OVER (PARTITION BY primary_type) AS t
    FROM facts WHERE domestic AND primary_type IN ('Battery', 'Assault', 'Criminal Damage') GROUP BY 1, 2, 3, 4
) ORDER BY primary_type, dow, time_of_day
