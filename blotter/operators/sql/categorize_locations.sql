-- uses: clean
SELECT DISTINCT location_description, location_category FROM clean_flags
