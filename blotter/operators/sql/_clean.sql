WITH
raw AS (SELECT * FROM incident_reports),
distinct_rows AS (SELECT DISTINCT * FROM raw),
parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p')
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S')
        END AS ts
    FROM distinct_rows
),
prepared AS (
    SELECT * REPLACE (
        coalesce(arrest, false) AS arrest,
        coalesce(domestic, false) AS domestic,
        coalesce(location_description, 'Unknown') AS location_description
    )
    FROM parsed WHERE ts IS NOT NULL AND id IS NOT NULL AND primary_type IS NOT NULL
),
label_values AS (
    SELECT DISTINCT lower(regexp_replace(v, '^\s+|\s+$', '', 'g')) AS s, v
    FROM (SELECT primary_type AS v FROM prepared UNION SELECT description FROM prepared)
),
titles AS (
    SELECT v, CASE WHEN s IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(s) + 1),
        lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(s, i - 1, 1), '^\p{L}$') THEN upper(substr(s, i, 1)) ELSE substr(s, i, 1) END), '') END AS t
    FROM label_values
),
labelled AS (
    SELECT p.* REPLACE (tp.t AS primary_type, td.t AS description)
    FROM prepared p
    LEFT JOIN titles tp ON p.primary_type = tp.v
    LEFT JOIN titles td ON p.description = td.v
),
label_n AS (SELECT primary_type AS label, count(*) AS n FROM labelled GROUP BY 1),
consolidated AS (
    SELECT l.* REPLACE (CASE WHEN n.n < 100 THEN 'Other Crimes' ELSE l.primary_type END AS primary_type)
    FROM labelled l JOIN label_n n ON l.primary_type = n.label
),
clean AS (
    SELECT
        id, case_number, ts AS date, block, iucr, primary_type, description, location_description, arrest, domestic,
        coalesce(CASE WHEN regexp_full_match(beat, '\s*\d+(\.\d*)?\s*') THEN TRY_CAST(regexp_extract(beat, '\d+') AS INTEGER) END, 0) AS beat,
        coalesce(CASE WHEN regexp_full_match(district, '\s*\d+(\.\d*)?\s*') THEN TRY_CAST(regexp_extract(district, '\d+') AS INTEGER) END, 0) AS district,
        coalesce(CASE WHEN regexp_full_match(ward, '\s*\d+(\.\d*)?\s*') THEN TRY_CAST(regexp_extract(ward, '\d+') AS INTEGER) END, 0) AS ward,
        coalesce(CASE WHEN regexp_full_match(community_area, '\s*\d+(\.\d*)?\s*') THEN TRY_CAST(regexp_extract(community_area, '\d+') AS INTEGER) END, 0) AS community_area,
        fbi_code, x_coordinate, y_coordinate, CAST(year(ts) AS INTEGER) AS year, updated_on, latitude, longitude, location,
        CAST(month(ts) AS INTEGER) AS month, strftime(ts, '%B') AS month_name, CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
        CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, strftime(ts, '%A') AS day_name,
        CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend, CAST(quarter(ts) AS INTEGER) AS quarter, CAST(weekofyear(ts) AS INTEGER) AS week_of_year,
        CASE WHEN hour(ts) BETWEEN 6 AND 11 THEN 'Morning' WHEN hour(ts) BETWEEN 12 AND 17 THEN 'Afternoon'
             WHEN hour(ts) BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS time_of_day,
        CASE primary_type
            WHEN 'Homicide' THEN 10 WHEN 'Criminal Sexual Assault' THEN 10 WHEN 'Robbery' THEN 8 WHEN 'Aggravated Assault' THEN 8
            WHEN 'Assault' THEN 7 WHEN 'Aggravated Battery' THEN 7 WHEN 'Weapons Violation' THEN 7
            WHEN 'Battery' THEN 6 WHEN 'Burglary' THEN 6 WHEN 'Motor Vehicle Theft' THEN 6
            WHEN 'Theft' THEN 5 WHEN 'Narcotics' THEN 5 WHEN 'Criminal Damage' THEN 4 WHEN 'Deceptive Practice' THEN 4
            ELSE 3 END AS severity_level,
        coalesce(latitude BETWEEN 41.6 AND 42.1 AND longitude BETWEEN -87.95 AND -87.5, false) AS has_valid_coords,
        CASE WHEN arrest THEN 1 ELSE 0 END AS is_cleared,
        CASE WHEN upper(location_description) LIKE '%STREET%' OR upper(location_description) LIKE '%SIDEWALK%' OR upper(location_description) LIKE '%ALLEY%' THEN 'Street'
             WHEN upper(location_description) LIKE '%RESIDENCE%' OR upper(location_description) LIKE '%APARTMENT%' OR upper(location_description) LIKE '%HOUSE%' OR upper(location_description) LIKE '%DRIVEWAY%' THEN 'Residence'
             WHEN upper(location_description) LIKE '%RESTAURANT%' OR upper(location_description) LIKE '%STORE%' OR upper(location_description) LIKE '%BANK%' OR upper(location_description) LIKE '%BAR%' OR upper(location_description) LIKE '%GAS STATION%' OR upper(location_description) LIKE '%COMMERCIAL%' THEN 'Commercial'
             WHEN upper(location_description) LIKE '%CTA%' OR upper(location_description) LIKE '%VEHICLE%' OR upper(location_description) LIKE '%PARKING%' OR upper(location_description) LIKE '%AIRPORT%' THEN 'Transport'
             WHEN upper(location_description) LIKE '%SCHOOL%' OR upper(location_description) LIKE '%PARK%' OR upper(location_description) LIKE '%HOSPITAL%' OR upper(location_description) LIKE '%CHURCH%' THEN 'Public'
             ELSE 'Other' END AS location_category
    FROM consolidated
),
clean_flags AS (
    SELECT *, CASE WHEN severity_level >= 7 THEN 1 ELSE 0 END AS is_high_severity FROM clean
),
