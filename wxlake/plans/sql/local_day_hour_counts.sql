SELECT city, CAST(ts_local AS DATE) AS day, count(*) AS readings, count(DISTINCT ts_utc) AS distinct_hours,
       count(*) - count(DISTINCT ts_utc) AS repeated
FROM readings WHERE metric = 'temperature' GROUP BY ALL
