-- uses: star
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
    strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend, false AS is_holiday
FROM (SELECT unnest(generate_series(CAST(min(date) AS DATE), CAST(max(date) AS DATE), INTERVAL 1 DAY)) AS d FROM star_rows)
