-- uses: star
SELECT a.id AS id_a, b.id AS id_b, (epoch(b.date) - epoch(a.date)) / 3600.0 AS hours_apart,
    sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude) + (a.longitude - b.longitude) * (a.longitude - b.longitude)) AS distance
FROM (SELECT * FROM star_rows WHERE primary_type = 'Burglary' AND has_valid_coords) a
JOIN (SELECT * FROM star_rows WHERE primary_type = 'Burglary' AND has_valid_coords) b
  ON (a.date < b.date OR (a.date = b.date AND a.id < b.id))
 AND epoch(b.date) - epoch(a.date) <= 7 * 86400
 AND sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude) + (a.longitude - b.longitude) * (a.longitude - b.longitude)) <= 0.002
