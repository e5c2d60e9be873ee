SELECT p.iucr, p.primary_type, p.n, coalesce(c.iucr, c2.iucr) AS matched_code,
    CASE WHEN coalesce(c.iucr, c2.iucr) IS NULL THEN 'unknown_code'
         WHEN p.primary_type IS NULL OR upper(regexp_replace(p.primary_type, '^\s+|\s+$', '', 'g')) <> coalesce(c.primary_type, c2.primary_type) THEN 'type_mismatch'
         WHEN NOT coalesce(c.active, c2.active) THEN 'inactive_code'
         WHEN c.iucr IS NULL THEN 'padded_code'
         ELSE 'ok' END AS status
FROM (SELECT iucr, primary_type, count(*) AS n FROM incident_reports GROUP BY 1, 2) p
LEFT JOIN offense_codes c ON p.iucr = c.iucr
LEFT JOIN offense_codes c2 ON c.iucr IS NULL AND (CASE WHEN length(p.iucr) < 4 THEN lpad(p.iucr, 4, '0') ELSE p.iucr END) = c2.iucr
