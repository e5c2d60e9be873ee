-- uses: clean
SELECT id, reported_beat, nearest_beat, distance, coalesce(reported_beat = nearest_beat, false) AS agrees
FROM (
    SELECT g.id, g.beat AS reported_beat,
        arg_min(b.beat, (sqrt((g.latitude - b.centroid_lat) * (g.latitude - b.centroid_lat) + (g.longitude - b.centroid_lon) * (g.longitude - b.centroid_lon)), b.beat)) AS nearest_beat,
        min(sqrt((g.latitude - b.centroid_lat) * (g.latitude - b.centroid_lat) + (g.longitude - b.centroid_lon) * (g.longitude - b.centroid_lon))) AS distance
    FROM (SELECT row_number() OVER () AS rid, * FROM clean_flags WHERE has_valid_coords) g CROSS JOIN police_beats b
    GROUP BY g.rid, g.id, g.beat
)
