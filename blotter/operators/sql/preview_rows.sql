SELECT id, date, primary_type, description, arrest, district FROM incident_reports
ORDER BY id NULLS FIRST, updated_on NULLS FIRST, date NULLS FIRST, primary_type NULLS FIRST, description NULLS FIRST,
    CAST(arrest AS VARCHAR) NULLS FIRST, district NULLS FIRST
LIMIT 5
