-- uses: star
SELECT CAST(s.id AS VARCHAR) AS incident_id, s.primary_type, s.description, 'crime_type_not_found' AS reason
FROM star_rows s
WHERE NOT EXISTS (SELECT 1 FROM type_lookup l WHERE s.primary_type IS NOT DISTINCT FROM l.lk_type AND s.description IS NOT DISTINCT FROM l.lk_desc)
