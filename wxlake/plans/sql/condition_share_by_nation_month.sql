SELECT nation, year, month, condition, readings,
       readings / sum(readings) OVER (PARTITION BY nation, year, month) AS share
FROM (
    SELECT nation, year(ts_local) AS year, month(ts_local) AS month, condition, count(*) AS readings
    FROM readings WHERE metric = 'weather_description' GROUP BY ALL
)
