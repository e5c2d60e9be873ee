-- uses: star
SELECT year, share_pct, incidents, places, needed AS places_needed, 100 * needed / places AS places_pct
FROM (
    SELECT year, share_pct, CAST(max(total) AS BIGINT) AS incidents, count(*) AS places, count(*) FILTER (held * 100 < share_pct * total) AS needed
    FROM (
        -- held: incidents at busier places, so a place is needed while they fall short of the share
        SELECT year, sum(n) OVER (PARTITION BY year) AS total,
            coalesce(sum(n) OVER (PARTITION BY year ORDER BY n DESC, latitude, longitude ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
        FROM (SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude, count(*) AS n FROM star_rows WHERE has_valid_coords GROUP BY ALL)
    ), (VALUES (25), (50), (80)) s(share_pct)
    GROUP BY year, share_pct
)
