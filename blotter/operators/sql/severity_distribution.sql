-- uses: clean
SELECT severity_level, count(*) AS n FROM clean_flags GROUP BY 1 ORDER BY severity_level
