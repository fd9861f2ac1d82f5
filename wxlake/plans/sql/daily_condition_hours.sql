SELECT city, CAST(ts_local AS DATE) AS day, condition, count(*) AS hours
FROM readings WHERE metric = 'weather_description' GROUP BY ALL
