-- uses: star
SELECT b.beat, b.district, b.area_km2, coalesce(c.n, 0) AS incidents, CASE WHEN b.area_km2 > 0 THEN coalesce(c.n, 0) / b.area_km2 END AS per_km2,
    CAST(rank() OVER (ORDER BY CASE WHEN b.area_km2 > 0 THEN coalesce(c.n, 0) / b.area_km2 END DESC NULLS LAST) AS INTEGER) AS priority
FROM police_beats b
LEFT JOIN (
    SELECT beat, count(*) AS n FROM star_rows
    WHERE is_high_severity = 1 AND CAST(date AS DATE) > (SELECT CAST(max(date) AS DATE) - 90 FROM star_rows) GROUP BY beat
) c ON c.beat = b.beat
ORDER BY priority, b.beat
