-- uses: clean
SELECT primary_type, n, n * 100.0 / sum(n) OVER () AS share_of_top FROM (
    SELECT primary_type, count(*) AS n FROM clean_flags GROUP BY 1 ORDER BY n DESC, primary_type LIMIT 10
) ORDER BY n DESC, primary_type
