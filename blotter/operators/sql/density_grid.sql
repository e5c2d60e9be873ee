-- uses: clean
SELECT lat_index, lon_index, CAST(lat_index * 0.01 AS DOUBLE) AS cell_lat, CAST(lon_index * 0.01 AS DOUBLE) AS cell_lon, count(*) AS n
FROM (
    SELECT CAST(floor(CAST(latitude AS DECIMAL(18,8)) / 0.01) AS BIGINT) AS lat_index,
        CAST(floor(CAST(longitude AS DECIMAL(18,8)) / 0.01) AS BIGINT) AS lon_index
    FROM clean_flags WHERE has_valid_coords
) GROUP BY 1, 2
