, monthly AS (
    SELECT nation, CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month,
           CAST(sum(CAST(value AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT) AS s, CAST(count(value) AS HUGEINT) AS n
    FROM readings WHERE metric = 'temperature' GROUP BY ALL
)
SELECT c.nation, c.year, c.month,
       CAST(sign(c.s) * ((2 * abs(c.s) + (c.n * 10000000)) // (2 * (c.n * 10000000))) AS DOUBLE) / 100000 AS mean,
       CAST(sign(p.s) * ((2 * abs(p.s) + (p.n * 10000000)) // (2 * (p.n * 10000000))) AS DOUBLE) / 100000 AS previous_mean,
       CAST(sign((c.s * p.n - p.s * c.n)) * ((2 * abs((c.s * p.n - p.s * c.n)) + (c.n * p.n * 10000000)) // (2 * (c.n * p.n * 10000000))) AS DOUBLE) / 100000 AS change
FROM monthly c JOIN monthly p ON p.nation = c.nation AND p.month = c.month AND p.year = c.year - 1
