WITH p AS (
    SELECT 1 AS o, 'date' AS field, count(date) AS nn, count(*) AS n FROM incident_reports
    UNION ALL SELECT 2, 'primary_type', count(primary_type), count(*) FROM incident_reports
    UNION ALL SELECT 3, 'latitude', count(latitude), count(*) FROM incident_reports
    UNION ALL SELECT 4, 'longitude', count(longitude), count(*) FROM incident_reports
    UNION ALL SELECT 5, 'district', count(district), count(*) FROM incident_reports
)
SELECT field, ((20000 * nn + n) // (2 * n)) / 100.0 AS pct,
    CASE WHEN ((20000 * nn + n) // (2 * n)) / 100.0 > 95 THEN 'ok' WHEN ((20000 * nn + n) // (2 * n)) / 100.0 > 80 THEN 'warn' ELSE 'fail' END AS status
FROM p ORDER BY o
