-- uses: clean
SELECT id, case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude, longitude, location, month, month_name, day, hour, day_of_week, day_name, is_weekend, quarter, week_of_year, time_of_day, severity_level, has_valid_coords, is_cleared, is_high_severity, location_category
FROM clean_flags
