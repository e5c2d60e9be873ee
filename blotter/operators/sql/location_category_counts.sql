-- uses: clean
SELECT location_category, count(*) AS n FROM clean_flags GROUP BY 1 ORDER BY n DESC, location_category
