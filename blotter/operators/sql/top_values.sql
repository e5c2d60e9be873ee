SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n,
    ((20000 * n + t) // (2 * t)) / 100.0 AS pct
FROM (SELECT primary_type AS value, count(*) AS n FROM incident_reports WHERE primary_type IS NOT NULL GROUP BY 1)
CROSS JOIN (SELECT count(*) AS t FROM incident_reports)
ORDER BY n DESC, value LIMIT 15
