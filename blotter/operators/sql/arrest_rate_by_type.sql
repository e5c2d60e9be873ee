-- uses: clean
SELECT primary_type, arrests, total, arrests * 100.0 / total AS rate FROM (
    SELECT primary_type, count(*) FILTER (WHERE arrest) AS arrests, count(*) AS total FROM clean_flags GROUP BY 1 ORDER BY primary_type LIMIT 10
) ORDER BY rate, primary_type
