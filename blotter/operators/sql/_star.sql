ranked_versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
            CAST(id AS VARCHAR) DESC NULLS LAST, case_number DESC NULLS LAST, strftime(date, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST,
            block DESC NULLS LAST, iucr DESC NULLS LAST, primary_type DESC NULLS LAST, description DESC NULLS LAST,
            location_description DESC NULLS LAST, CAST(arrest AS VARCHAR) DESC NULLS LAST, CAST(domestic AS VARCHAR) DESC NULLS LAST,
            CAST(beat AS VARCHAR) DESC NULLS LAST, CAST(district AS VARCHAR) DESC NULLS LAST, CAST(ward AS VARCHAR) DESC NULLS LAST,
            CAST(community_area AS VARCHAR) DESC NULLS LAST, fbi_code DESC NULLS LAST, CAST(x_coordinate AS VARCHAR) DESC NULLS LAST,
            CAST(y_coordinate AS VARCHAR) DESC NULLS LAST, CAST(year AS VARCHAR) DESC NULLS LAST, updated_on DESC NULLS LAST,
            CAST(latitude AS VARCHAR) DESC NULLS LAST, CAST(longitude AS VARCHAR) DESC NULLS LAST, location DESC NULLS LAST
    ) AS rn
    FROM clean_flags
),
star_rows AS (
    SELECT * EXCLUDE (rn) FROM ranked_versions
    WHERE rn = 1 AND date >= TIMESTAMP '2021-01-01 00:00:00' AND date <= TIMESTAMP '2026-12-31 00:00:00'
),
crime_types AS (
    SELECT DISTINCT left(primary_type, 100) AS primary_type, left(description, 255) AS description, severity_level,
        coalesce(left(fbi_code, 10), '') AS fbi_code, coalesce(left(iucr, 10), '') AS iucr
    FROM star_rows
),
dim_crime_type AS (
    SELECT row_number() OVER (ORDER BY primary_type NULLS FIRST, description NULLS FIRST, severity_level NULLS FIRST, fbi_code NULLS FIRST, iucr NULLS FIRST) AS crime_type_key, *
    FROM crime_types
),
type_lookup AS (
    SELECT primary_type AS lk_type, description AS lk_desc, max(crime_type_key) AS crime_type_key
    FROM dim_crime_type GROUP BY 1, 2
),
facts AS (
    SELECT s.*, l.crime_type_key, CAST(s.date AS DATE) AS full_date, CAST(isodow(s.date) - 1 AS INTEGER) AS dow,
        CASE WHEN hour(s.date) BETWEEN 7 AND 14 THEN 'Day' WHEN hour(s.date) BETWEEN 15 AND 22 THEN 'Evening' ELSE 'Night' END AS shift_period,
        CASE WHEN s.primary_type LIKE '%Homicide%' OR s.primary_type LIKE '%Criminal Sexual Assault%' OR s.primary_type LIKE '%Robbery%'
                  OR s.primary_type LIKE '%Assault%' OR s.primary_type LIKE '%Battery%' THEN 'Violent'
             WHEN s.primary_type LIKE '%Burglary%' OR s.primary_type LIKE '%Theft%' OR s.primary_type LIKE '%Motor Vehicle Theft%'
                  OR s.primary_type LIKE '%Criminal Damage%' THEN 'Property'
             ELSE 'Other' END AS category
    FROM star_rows s
    JOIN type_lookup l ON s.primary_type IS NOT DISTINCT FROM l.lk_type AND s.description IS NOT DISTINCT FROM l.lk_desc
),
