SELECT nation, CAST(year(ts_local) AS INTEGER) AS year, city,
       CASE WHEN month(ts_local) BETWEEN 6 AND 9 THEN 'warm' ELSE 'cold' END AS season,
       count(*) AS readings, avg(value) AS mean
FROM readings
WHERE metric = 'temperature' AND hour(ts_local) BETWEEN 12 AND 15
  AND (month(ts_local) BETWEEN 6 AND 9 OR month(ts_local) BETWEEN 1 AND 4)
GROUP BY ALL
