SELECT CAST(position AS INTEGER) AS position, column_name, data_type, rows, non_null, rows - non_null AS nulls,
    CAST(round(CAST((rows - non_null) * 100 AS DECIMAL(38,6)) / rows, 2) AS DOUBLE) AS null_pct, distinct_values
FROM (
    SELECT 1 AS position, 'id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(id) AS non_null, count(DISTINCT id) AS distinct_values FROM incident_reports
    UNION ALL SELECT 2, 'case_number', 'string', count(*), count(case_number), count(DISTINCT case_number) FROM incident_reports
    UNION ALL SELECT 3, 'date', 'string', count(*), count(date), count(DISTINCT date) FROM incident_reports
    UNION ALL SELECT 4, 'block', 'string', count(*), count(block), count(DISTINCT block) FROM incident_reports
    UNION ALL SELECT 5, 'iucr', 'string', count(*), count(iucr), count(DISTINCT iucr) FROM incident_reports
    UNION ALL SELECT 6, 'primary_type', 'string', count(*), count(primary_type), count(DISTINCT primary_type) FROM incident_reports
    UNION ALL SELECT 7, 'description', 'string', count(*), count(description), count(DISTINCT description) FROM incident_reports
    UNION ALL SELECT 8, 'location_description', 'string', count(*), count(location_description), count(DISTINCT location_description) FROM incident_reports
    UNION ALL SELECT 9, 'arrest', 'boolean', count(*), count(arrest), count(DISTINCT arrest) FROM incident_reports
    UNION ALL SELECT 10, 'domestic', 'boolean', count(*), count(domestic), count(DISTINCT domestic) FROM incident_reports
    UNION ALL SELECT 11, 'beat', 'string', count(*), count(beat), count(DISTINCT beat) FROM incident_reports
    UNION ALL SELECT 12, 'district', 'string', count(*), count(district), count(DISTINCT district) FROM incident_reports
    UNION ALL SELECT 13, 'ward', 'string', count(*), count(ward), count(DISTINCT ward) FROM incident_reports
    UNION ALL SELECT 14, 'community_area', 'string', count(*), count(community_area), count(DISTINCT community_area) FROM incident_reports
    UNION ALL SELECT 15, 'fbi_code', 'string', count(*), count(fbi_code), count(DISTINCT fbi_code) FROM incident_reports
    UNION ALL SELECT 16, 'x_coordinate', 'double', count(*), count(x_coordinate), count(DISTINCT x_coordinate) FROM incident_reports
    UNION ALL SELECT 17, 'y_coordinate', 'double', count(*), count(y_coordinate), count(DISTINCT y_coordinate) FROM incident_reports
    UNION ALL SELECT 18, 'year', 'int', count(*), count(year), count(DISTINCT year) FROM incident_reports
    UNION ALL SELECT 19, 'updated_on', 'string', count(*), count(updated_on), count(DISTINCT updated_on) FROM incident_reports
    UNION ALL SELECT 20, 'latitude', 'double', count(*), count(latitude), count(DISTINCT latitude) FROM incident_reports
    UNION ALL SELECT 21, 'longitude', 'double', count(*), count(longitude), count(DISTINCT longitude) FROM incident_reports
    UNION ALL SELECT 22, 'location', 'string', count(*), count(location), count(DISTINCT location) FROM incident_reports
)
ORDER BY position
