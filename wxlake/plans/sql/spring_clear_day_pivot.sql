SELECT city, year(day) AS year,
       count(*) FILTER (WHERE month(day) = 3 AND clear_hours >= 18) AS march,
       count(*) FILTER (WHERE month(day) = 4 AND clear_hours >= 18) AS april,
       count(*) FILTER (WHERE month(day) = 5 AND clear_hours >= 18) AS may
FROM (
    SELECT city, CAST(ts_local AS DATE) AS day, count(*) FILTER (WHERE condition = 'sky is clear') AS clear_hours
    FROM readings WHERE metric = 'weather_description' AND month(ts_local) IN (3, 4, 5)
    GROUP BY ALL
)
GROUP BY ALL
