SELECT nation, CAST(ts_utc AS DATE) AS day, count(*) AS readings, count(DISTINCT city) AS cities
FROM readings WHERE metric = 'temperature' GROUP BY ALL
