-- uses: clean
SELECT p.primary_type AS raw_type, t.t AS normalized, n.n, CASE WHEN n.n < 100 THEN 'Other Crimes' ELSE t.t END AS final_label
FROM (SELECT DISTINCT primary_type FROM prepared) p
JOIN titles t ON p.primary_type = t.v
JOIN label_n n ON t.t = n.label
