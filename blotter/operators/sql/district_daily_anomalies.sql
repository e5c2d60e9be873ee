-- uses: star
SELECT district, date, n, baseline_mean, baseline_std, (n - baseline_mean) / baseline_std AS z
FROM (
    SELECT district, date, n,
        count(n) OVER w AS cnt, avg(n) OVER w AS baseline_mean, stddev_samp(n) OVER w AS baseline_std
    FROM (
        SELECT d.district, CAST(d.date AS DATE) AS date, coalesce(c.n, 0) AS n
        FROM (SELECT district, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS date
              FROM (SELECT district, CAST(date AS DATE) AS day FROM star_rows WHERE district > 0) GROUP BY district) d
        LEFT JOIN (SELECT district, CAST(date AS DATE) AS day, count(*) AS n FROM star_rows WHERE district > 0 GROUP BY 1, 2) c
            ON c.district = d.district AND c.day = CAST(d.date AS DATE)
    )
    WINDOW w AS (PARTITION BY district ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
WHERE cnt = 28 AND baseline_std > 0 AND (n - baseline_mean) / baseline_std >= 3
ORDER BY district, date
