, good AS (
    SELECT city, year(day) AS year
    FROM (
        SELECT city, CAST(ts_local AS DATE) AS day FROM readings
        WHERE metric = 'weather_description' AND condition = 'sky is clear' AND month(ts_utc) IN (3, 4, 5)
        GROUP BY ALL HAVING count(*) >= 18
    )
    WHERE month(day) IN (3, 4, 5)
    GROUP BY city, year(day), month(day) HAVING count(*) >= 15
)
SELECT CAST(year AS INTEGER) AS year, list_sort(list(DISTINCT city)) AS cities
FROM (SELECT year, city FROM good GROUP BY year, city HAVING count(*) = 3)
GROUP BY year
