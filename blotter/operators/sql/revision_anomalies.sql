SELECT change_id, id, list_sort(list_filter([
        CASE WHEN copies > 1 THEN 'duplicate_delivery' END,
        CASE WHEN NOT known THEN 'orphan' END,
        CASE WHEN lower(regexp_replace(change_kind, '^\s+|\s+$', '', 'g')) NOT IN ('update', 'delete') THEN 'unknown_kind' END,
        CASE WHEN same > 1 THEN 'timestamp_tie' END], lambda x: x IS NOT NULL)) AS reasons
FROM (
    SELECT p.*, p.id IN (SELECT id FROM incident_reports) AS known,
        count(*) OVER (PARTITION BY p.id, p.changed_at) AS same
    FROM (SELECT change_id, count(*) AS copies, first(id) AS id, first(change_kind) AS change_kind, first(changed_at) AS changed_at
          FROM incident_revisions GROUP BY change_id) p
)
WHERE copies > 1 OR NOT known OR lower(regexp_replace(change_kind, '^\s+|\s+$', '', 'g')) NOT IN ('update', 'delete') OR same > 1
