-- uses: star
SELECT a.primary_type AS crime1, b.primary_type AS crime2, count(*) AS districts_with_both,
    CAST(sum(a.n) // count(*) AS BIGINT) AS avg_count_crime1, CAST(sum(b.n) // count(*) AS BIGINT) AS avg_count_crime2
FROM (SELECT district, primary_type, count(*) AS n FROM facts WHERE district > 0 GROUP BY 1, 2 HAVING count(*) >= 10) a
JOIN (SELECT district, primary_type, count(*) AS n FROM facts WHERE district > 0 GROUP BY 1, 2 HAVING count(*) >= 10) b
    ON a.district = b.district AND a.primary_type < b.primary_type
GROUP BY 1, 2 HAVING count(*) >= 15 ORDER BY districts_with_both DESC, crime1, crime2
