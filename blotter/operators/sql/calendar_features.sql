SELECT id, date, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, strftime(ts, '%B') AS month_name, CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
    CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, strftime(ts, '%A') AS day_name, CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    CAST(quarter(ts) AS INTEGER) AS quarter, CAST(weekofyear(ts) AS INTEGER) AS week_of_year,
    CASE WHEN hour(ts) BETWEEN 6 AND 11 THEN 'Morning' WHEN hour(ts) BETWEEN 12 AND 17 THEN 'Afternoon'
         WHEN hour(ts) BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS time_of_day
FROM (
    SELECT id, date,
        CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p')
             WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM (SELECT DISTINCT id, date FROM incident_reports)
) WHERE ts IS NOT NULL
