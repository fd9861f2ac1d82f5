SELECT city, CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month, count(*) AS readings,
       CAST(sign(CAST(sum(CAST(value AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(value AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT)) + (CAST(count(value) AS HUGEINT) * 10000000)) // (2 * (CAST(count(value) AS HUGEINT) * 10000000))) AS DOUBLE) / 100000 AS mean, CAST(round(CAST(CAST(stddev_pop(value) AS VARCHAR) AS DECIMAL(38,20)), 5) AS DOUBLE) AS stddev, min(value) AS min, max(value) AS max
FROM readings WHERE metric = 'temperature'
GROUP BY city, year(ts_local), month(ts_local)
