SELECT metric, city, ts_utc, count(*) AS copies,
       count(DISTINCT value) + count(DISTINCT condition) AS distinct_values
FROM readings GROUP BY metric, city, ts_utc HAVING count(*) >= 2
