, diffs AS (
    SELECT nation, year, city, ws, wn, cs, cn, ws / wn - cs / cn AS diff
    FROM (
        SELECT nation, CAST(year(ts_local) AS INTEGER) AS year, city,
               CAST(sum(CAST(CASE WHEN month(ts_local) BETWEEN 6 AND 9 THEN value END AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT) AS ws, CAST(count(CASE WHEN month(ts_local) BETWEEN 6 AND 9 THEN value END) AS HUGEINT) AS wn, CAST(sum(CAST(CASE WHEN month(ts_local) BETWEEN 1 AND 4 THEN value END AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT) AS cs, CAST(count(CASE WHEN month(ts_local) BETWEEN 1 AND 4 THEN value END) AS HUGEINT) AS cn
        FROM readings
        WHERE metric = 'temperature' AND hour(ts_local) BETWEEN 12 AND 15 AND year(ts_local) IN (2016, 2017)
        GROUP BY ALL
    )
    WHERE wn > 0 AND cn > 0
), ranked AS (
    SELECT *, (ws * cn - cs * wn) AS num, (wn * cn * 10000000) AS den,
           row_number() OVER (PARTITION BY nation, year ORDER BY (ws * cn - cs * wn) / (wn * cn) DESC, city) AS position
    FROM diffs
)
SELECT c.city AS "City", c.nation AS "Nation", CAST(c.position AS INTEGER) AS "Position", '2017' AS "Year",
       CAST(sign(c.num) * ((2 * abs(c.num) + c.den) // (2 * c.den)) AS DOUBLE) / 100000 AS "Diffvalue", CAST(p.position AS INTEGER) AS "Previousposition", '2016' AS "Previousyear",
       CAST(sign(p.num) * ((2 * abs(p.num) + p.den) // (2 * p.den)) AS DOUBLE) / 100000 AS "Previousdiffvalue"
FROM ranked c JOIN ranked p ON p.city = c.city AND p.nation = c.nation AND p.year = 2016
WHERE c.year = 2017 AND c.position <= 3
