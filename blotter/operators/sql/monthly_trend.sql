-- uses: clean
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS n FROM clean_flags GROUP BY 1 ORDER BY 1
