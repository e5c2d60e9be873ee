SELECT 'arrest' AS flag, count(*) FILTER (WHERE arrest) AS n,
    ((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 100.0 AS pct FROM incident_reports
UNION ALL
SELECT 'domestic', count(*) FILTER (WHERE domestic), ((20000 * count(*) FILTER (WHERE domestic) + count(*)) // (2 * count(*))) / 100.0 FROM incident_reports
