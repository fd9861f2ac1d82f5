SELECT city, day, condition, n AS readings, n / total AS share
FROM (
    SELECT city, CAST(ts_local AS DATE) AS day, condition, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY city, CAST(ts_local AS DATE)) AS total,
           row_number() OVER (PARTITION BY city, CAST(ts_local AS DATE) ORDER BY count(*) DESC, condition) AS place
    FROM readings WHERE metric = 'weather_description' GROUP BY city, CAST(ts_local AS DATE), condition
)
WHERE place = 1
