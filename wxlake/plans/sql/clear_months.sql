SELECT city, year(day) AS year, month(day) AS month, count(*) AS clear_days
FROM (
    SELECT city, CAST(ts_local AS DATE) AS day FROM readings
    WHERE metric = 'weather_description' AND condition = 'sky is clear'
    GROUP BY ALL HAVING count(*) >= 18
)
GROUP BY ALL HAVING count(*) >= 15
