SELECT min(ts) AS earliest, max(ts) AS latest, list_sort(list_distinct(list(CAST(year(ts) AS INTEGER)) FILTER (WHERE ts IS NOT NULL))) AS years,
    CAST(floor((epoch(max(ts)) - epoch(min(ts))) / 86400) AS BIGINT) AS elapsed_days, count(ts) AS parsed_rows, count(*) - count(ts) AS unparsed_rows
FROM (
    SELECT CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p')
                WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM incident_reports
)
