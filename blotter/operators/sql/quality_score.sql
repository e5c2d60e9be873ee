WITH p AS (
    SELECT count(*) AS n, count(date) AS a, count(primary_type) AS b, count(latitude) AS c, count(longitude) AS d, count(district) AS e
    FROM incident_reports
),
h AS (
    SELECT (20000 * a + n) // (2 * n) + (20000 * b + n) // (2 * n) + (20000 * c + n) // (2 * n)
         + (20000 * d + n) // (2 * n) + (20000 * e + n) // (2 * n) AS hundredths
    FROM p
)
SELECT ((2 * hundredths + 5) // 10) / 100.0 AS score FROM h
