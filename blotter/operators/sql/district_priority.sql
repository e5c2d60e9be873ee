-- uses: star
SELECT district, n AS total_incidents, sev AS avg_severity, rate AS arrest_rate, high AS high_severity_crimes,
    CASE WHEN n > pn AND sev > ps AND rate < pr THEN 'Critical - Immediate Action' WHEN n > pn OR sev > ps THEN 'High Priority' ELSE 'Standard' END AS priority_level,
    CASE WHEN rate < pr THEN 'Increase detective resources' WHEN n > pn THEN 'Increase patrol presence' WHEN sev > ps THEN 'Deploy specialized units'
         ELSE 'Maintain current levels' END AS recommendation
FROM (
    SELECT district, count(*) AS n, CAST(sum(severity_level) // count(*) AS INTEGER) AS sev,
        CAST(((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS rate,
        count(*) FILTER (WHERE is_high_severity = 1) AS high
    FROM facts WHERE district > 0 GROUP BY district
) d
CROSS JOIN (
    SELECT quantile_cont(CAST(n AS DOUBLE), 0.75) AS pn, quantile_cont(CAST(sev AS DOUBLE), 0.75) AS ps, quantile_cont(CAST(rate AS DOUBLE), 0.25) AS pr FROM (
        SELECT count(*) AS n, CAST(sum(severity_level) // count(*) AS INTEGER) AS sev,
            CAST(((20000 * count(*) FILTER (WHERE arrest) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS rate
        FROM facts WHERE district > 0 GROUP BY district
    )
) q
ORDER BY CASE WHEN priority_level = 'Critical - Immediate Action' THEN 0 WHEN priority_level = 'High Priority' THEN 1 ELSE 2 END, n DESC, district
