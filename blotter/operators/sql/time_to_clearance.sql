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
)
SELECT upper(regexp_replace(b.primary_type, '^\s+|\s+$', '', 'g')) AS primary_type, count(*) AS open_incidents, count(c.cleared_at) AS cleared_later,
    median((epoch_us(c.cleared_at) - epoch_us(b.at)) / 86400e6) AS median_days
FROM (SELECT *, coalesce(try_strptime(date, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date, '%Y-%m-%dT%H:%M:%S')) AS at FROM base) b
LEFT JOIN (
    SELECT id, min(changed_at) FILTER (kind = 'update' AND arrest) AS cleared_at, arg_max(kind, (changed_at, change_id)) AS last_kind FROM applicable GROUP BY id
) c ON c.id = b.id
WHERE b.primary_type IS NOT NULL AND NOT coalesce(b.arrest, false) AND coalesce(c.last_kind <> 'delete', true)
    AND b.at BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2026-12-31'
GROUP BY 1
