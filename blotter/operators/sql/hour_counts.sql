-- uses: clean
SELECT hour, count(*) AS n FROM clean_flags GROUP BY 1 ORDER BY hour
