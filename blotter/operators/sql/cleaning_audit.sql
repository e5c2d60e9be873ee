-- uses: clean
SELECT (SELECT count(*) FROM raw) AS raw_rows,
    (SELECT count(*) FROM raw) - (SELECT count(*) FROM distinct_rows) AS duplicates_removed,
    (SELECT count(*) FROM parsed WHERE ts IS NULL) AS bad_dates_removed,
    (SELECT count(*) FROM parsed WHERE ts IS NOT NULL AND (id IS NULL OR primary_type IS NULL)) AS missing_keys_removed,
    (SELECT count(*) FROM clean_flags) AS clean_rows,
    (SELECT count(*) FROM clean_flags WHERE latitude IS NULL OR longitude IS NULL) AS no_coords,
    (SELECT count(*) FROM clean_flags WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT has_valid_coords) AS out_of_box,
    (SELECT count(*) FROM clean_flags WHERE has_valid_coords) AS valid_coords
