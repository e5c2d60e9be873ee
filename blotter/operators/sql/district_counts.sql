-- uses: clean
SELECT district, count(*) AS n FROM clean_flags WHERE district > 0 GROUP BY 1 ORDER BY n DESC, district
