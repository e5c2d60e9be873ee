SELECT CAST(received_at AS DATE) AS received_date, count(*) AS changes,
    count(*) FILTER (WHERE epoch(received_at) - epoch(changed_at) > 86400) AS late_changes,
    CAST(max(floor(epoch(received_at) - epoch(changed_at))) AS BIGINT) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM incident_revisions) GROUP BY 1 ORDER BY 1
