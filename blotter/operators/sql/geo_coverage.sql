WITH r AS (
    SELECT
        CASE WHEN regexp_full_match(district, '\s*\d+(\.\d*)?\s*') THEN TRY_CAST(regexp_extract(district, '\d+') AS INTEGER) END AS district,
        CASE WHEN regexp_full_match(ward, '\s*\d+(\.\d*)?\s*') THEN TRY_CAST(regexp_extract(ward, '\d+') AS INTEGER) END AS ward,
        CASE WHEN regexp_full_match(community_area, '\s*\d+(\.\d*)?\s*') THEN TRY_CAST(regexp_extract(community_area, '\d+') AS INTEGER) END AS community_area,
        CASE WHEN regexp_full_match(beat, '\s*\d+(\.\d*)?\s*') THEN TRY_CAST(regexp_extract(beat, '\d+') AS INTEGER) END AS beat,
        latitude
    FROM incident_reports
)
SELECT count(DISTINCT district) AS districts, count(DISTINCT ward) AS wards, count(DISTINCT community_area) AS community_areas,
    count(DISTINCT beat) AS beats, count(latitude) AS with_latitude,
    ((20000 * count(latitude) + count(*)) // (2 * count(*))) / 100.0 AS latitude_pct
FROM r
