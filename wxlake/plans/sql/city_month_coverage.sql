SELECT metric, city, year, month, hours, expected, least(hours / expected, 1.0) AS coverage
FROM (
    SELECT metric, city, year(h) AS year, month(h) AS month, count(*) AS hours,
           day(last_day(min(h))) * 24 AS expected
    FROM (SELECT DISTINCT metric, city, ts_utc AS h FROM readings)
    GROUP BY ALL
)
