-- uses: star
SELECT district, beat, n AS incidents, sev AS avg_severity, workload, district_workload,
    CAST(((20000 * workload + district_workload) // (2 * district_workload)) / 100.0 AS DECIMAL(5,2)) AS workload_share
FROM (
    SELECT *, CAST(sum(workload) OVER (PARTITION BY district) AS BIGINT) AS district_workload FROM (
        SELECT district, beat, count(*) AS n, CAST(sum(severity_level) // count(*) AS INTEGER) AS sev,
            CAST(count(*) * (sum(severity_level) // count(*)) AS BIGINT) AS workload
        FROM facts WHERE district > 0 AND beat > 0 GROUP BY 1, 2
    )
) ORDER BY district, workload DESC, beat
