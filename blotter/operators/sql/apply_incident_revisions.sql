WITH base AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
            CAST(id AS VARCHAR) DESC NULLS LAST, case_number DESC NULLS LAST, date DESC NULLS LAST, block DESC NULLS LAST, iucr DESC NULLS LAST,
            primary_type DESC NULLS LAST, description DESC NULLS LAST, location_description DESC NULLS LAST, CAST(arrest AS VARCHAR) DESC NULLS LAST,
            CAST(domestic AS VARCHAR) DESC NULLS LAST, beat DESC NULLS LAST, district DESC NULLS LAST, ward DESC NULLS LAST,
            community_area DESC NULLS LAST, fbi_code DESC NULLS LAST, CAST(x_coordinate AS VARCHAR) DESC NULLS LAST,
            CAST(y_coordinate AS VARCHAR) DESC NULLS LAST, CAST(year AS VARCHAR) DESC NULLS LAST, updated_on DESC NULLS LAST,
            CAST(latitude AS VARCHAR) DESC NULLS LAST, CAST(longitude AS VARCHAR) DESC NULLS LAST, location DESC NULLS LAST) AS rn
        FROM incident_reports
    ) WHERE rn = 1
),
changes AS (
    SELECT c.*, lower(regexp_replace(c.change_kind, '^\s+|\s+$', '', 'g')) AS kind
    FROM (SELECT DISTINCT * FROM incident_revisions) c
),
applicable AS (
    SELECT c.* FROM changes c JOIN base b ON c.id = b.id
    WHERE c.kind IN ('update', 'delete')
      AND (try_strptime(b.updated_on, '%m/%d/%Y %I:%M:%S %p') IS NULL OR c.changed_at > try_strptime(b.updated_on, '%m/%d/%Y %I:%M:%S %p'))
),
decisive AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn FROM applicable)
    WHERE rn = 1
)
SELECT b.id, b.case_number, b.date, b.block,
    CASE WHEN d.kind = 'update' THEN d.iucr ELSE b.iucr END AS iucr,
    CASE WHEN d.kind = 'update' THEN d.primary_type ELSE b.primary_type END AS primary_type,
    CASE WHEN d.kind = 'update' THEN d.description ELSE b.description END AS description,
    CASE WHEN d.kind = 'update' THEN d.location_description ELSE b.location_description END AS location_description,
    CASE WHEN d.kind = 'update' THEN d.arrest ELSE b.arrest END AS arrest,
    CASE WHEN d.kind = 'update' THEN d.domestic ELSE b.domestic END AS domestic,
    CASE WHEN d.kind = 'update' THEN d.beat ELSE b.beat END AS beat,
    CASE WHEN d.kind = 'update' THEN d.district ELSE b.district END AS district,
    b.ward, b.community_area, b.fbi_code, b.x_coordinate, b.y_coordinate, b.year,
    CASE WHEN d.kind = 'update' THEN strftime(d.changed_at, '%m/%d/%Y %I:%M:%S %p') ELSE b.updated_on END AS updated_on,
    CASE WHEN d.kind = 'update' THEN d.latitude ELSE b.latitude END AS latitude,
    CASE WHEN d.kind = 'update' THEN d.longitude ELSE b.longitude END AS longitude,
    b.location
FROM base b LEFT JOIN decisive d ON b.id = d.id
WHERE d.kind IS NULL OR d.kind = 'update'
