-- uses: star
SELECT b.beat, y.year, b.district, coalesce(c.n, 0) AS incidents, coalesce(c.n, 0) / b.area_km2 AS per_km2
FROM police_beats b
CROSS JOIN (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year FROM star_rows) y
LEFT JOIN (SELECT beat, CAST(year(date) AS INTEGER) AS year, count(*) AS n FROM star_rows GROUP BY 1, 2) c ON c.beat = b.beat AND c.year = y.year
