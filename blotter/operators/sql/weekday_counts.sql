-- uses: clean
SELECT d.day_name, c.n FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) d(o, day_name)
LEFT JOIN (SELECT day_name, count(*) AS n FROM clean_flags GROUP BY 1) c ON d.day_name = c.day_name ORDER BY d.o
