-- uses: clean
SELECT g.district, g.beat, g.n, b.district AS listed_district,
    CASE WHEN b.district IS NULL THEN 'unknown_beat' WHEN b.district <> g.district THEN 'district_mismatch' ELSE 'ok' END AS status
FROM (SELECT district, beat, count(*) AS n FROM clean_flags WHERE beat > 0 GROUP BY 1, 2) g
LEFT JOIN police_beats b ON g.beat = b.beat
