-- uses: clean
SELECT d.time_of_day, c.n FROM (VALUES (0, 'Morning'), (1, 'Afternoon'), (2, 'Evening'), (3, 'Night')) d(o, time_of_day)
LEFT JOIN (SELECT time_of_day, count(*) AS n FROM clean_flags GROUP BY 1) c ON d.time_of_day = c.time_of_day ORDER BY d.o
