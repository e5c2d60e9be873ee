-- uses: clean
SELECT (SELECT count(*) FROM raw) AS initial_records, count(*) AS final_records,
    ((2000 * count(*) + (SELECT count(*) FROM raw)) // (2 * (SELECT count(*) FROM raw))) / 10.0 AS retention_pct,
    CAST(min(date) AS DATE) AS date_from, CAST(max(date) AS DATE) AS date_to, list_sort(list_distinct(list(CAST(year AS INTEGER)))) AS years,
    count(DISTINCT primary_type) AS crime_types, count(DISTINCT district) FILTER (WHERE district > 0) AS districts,
    count(*) FILTER (WHERE has_valid_coords) AS with_coordinates, count(*) FILTER (WHERE arrest) AS arrests,
    count(*) FILTER (WHERE domestic) AS domestic_cases, ((200 * sum(severity_level) + count(*)) // (2 * count(*))) / 100.0 AS avg_severity
FROM clean_flags
