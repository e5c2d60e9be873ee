-- uses: clean
SELECT n AS total_incidents, arrests, arrests * 100.0 / n AS arrests_pct, dom AS domestic_cases, dom * 100.0 / n AS domestic_cases_pct,
    high AS high_severity, high * 100.0 / n AS high_severity_pct, valid AS valid_coords, valid * 100.0 / n AS valid_coords_pct,
    days AS date_range_days, CASE WHEN days <> 0 THEN n / days END AS avg_daily, districts, beats
FROM (
    SELECT count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests, count(*) FILTER (WHERE domestic) AS dom,
        count(*) FILTER (WHERE is_high_severity = 1) AS high, count(*) FILTER (WHERE has_valid_coords) AS valid,
        CAST(floor((epoch(max(date)) - epoch(min(date))) / 86400) AS BIGINT) AS days,
        count(DISTINCT district) AS districts, count(DISTINCT beat) AS beats
    FROM clean_flags
)
