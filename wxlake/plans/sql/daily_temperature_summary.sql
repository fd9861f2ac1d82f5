SELECT city, CAST(ts_local AS DATE) AS day, count(*) AS readings, CAST(sign(CAST(sum(CAST(value AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(value AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT)) + (CAST(count(value) AS HUGEINT) * 10000000)) // (2 * (CAST(count(value) AS HUGEINT) * 10000000))) AS DOUBLE) / 100000 AS mean,
       min(value) AS min, max(value) AS max, max(value) - min(value) AS range
FROM readings WHERE metric = 'temperature'
GROUP BY city, CAST(ts_local AS DATE)
