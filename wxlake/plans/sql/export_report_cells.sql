, clear_good AS (
    SELECT city, year(day) AS year
    FROM (
        SELECT city, CAST(ts_local AS DATE) AS day FROM readings
        WHERE metric = 'weather_description' AND condition = 'sky is clear' AND month(ts_utc) IN (3, 4, 5)
        GROUP BY ALL HAVING count(*) >= 18
    )
    WHERE month(day) IN (3, 4, 5)
    GROUP BY city, year(day), month(day) HAVING count(*) >= 15
), report1 AS (
    SELECT CAST(row_number() OVER (PARTITION BY year ORDER BY city) AS VARCHAR) AS "Index",
           CAST(year AS VARCHAR) AS "Year", city AS "City"
    FROM (SELECT year, city FROM clear_good GROUP BY year, city HAVING count(*) = 3)
), report2 AS (
    SELECT metric, nation AS "Nation", CAST(year(ts_local) AS VARCHAR) AS "Year", CAST(month(ts_local) AS VARCHAR) AS "Month",
           CAST(sign(CAST(sum(CAST(value AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(value AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT)) + (CAST(count(value) AS HUGEINT) * 10000000)) // (2 * (CAST(count(value) AS HUGEINT) * 10000000))) AS DOUBLE) / 100000 AS "Mean", CAST(round(CAST(CAST(stddev_pop(value) AS VARCHAR) AS DECIMAL(38,20)), 5) AS DOUBLE) AS "Stddev",
           min(value) AS "Min", max(value) AS "Max"
    FROM readings WHERE metric IN ('temperature', 'humidity', 'pressure')
    GROUP BY metric, nation, year(ts_local), month(ts_local)
), swing AS (
    SELECT nation, year, city, ws, wn, cs, cn
    FROM (
        SELECT nation, CAST(year(ts_local) AS INTEGER) AS year, city,
               CAST(sum(CAST(CASE WHEN month(ts_local) BETWEEN 6 AND 9 THEN value END AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT) AS ws, CAST(count(CASE WHEN month(ts_local) BETWEEN 6 AND 9 THEN value END) AS HUGEINT) AS wn, CAST(sum(CAST(CASE WHEN month(ts_local) BETWEEN 1 AND 4 THEN value END AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT) AS cs, CAST(count(CASE WHEN month(ts_local) BETWEEN 1 AND 4 THEN value END) AS HUGEINT) AS cn
        FROM readings
        WHERE metric = 'temperature' AND hour(ts_local) BETWEEN 12 AND 15 AND year(ts_local) IN (2016, 2017)
        GROUP BY ALL
    )
    WHERE wn > 0 AND cn > 0
), swing_ranked AS (
    SELECT *, (ws * cn - cs * wn) AS num, (wn * cn * 10000000) AS den,
           row_number() OVER (PARTITION BY nation, year ORDER BY (ws * cn - cs * wn) / (wn * cn) DESC, city) AS position
    FROM swing
), report3 AS (
    SELECT c.city AS "City", c.nation AS "Nation", CAST(c.position AS INTEGER) AS "Position", '2017' AS "Year",
           CAST(sign(c.num) * ((2 * abs(c.num) + c.den) // (2 * c.den)) AS DOUBLE) / 100000 AS "Diffvalue", CAST(p.position AS INTEGER) AS "Previousposition",
           '2016' AS "Previousyear", CAST(sign(p.num) * ((2 * abs(p.num) + p.den) // (2 * p.den)) AS DOUBLE) / 100000 AS "Previousdiffvalue"
    FROM swing_ranked c JOIN swing_ranked p ON p.city = c.city AND p.nation = c.nation AND p.year = 2016
    WHERE c.year = 2017 AND c.position <= 3
)
SELECT "Year" || ':' || "Index" AS row_key, 'Query1' AS "table", 'query1' AS family, 'City' AS qualifier, "City" AS value FROM report1
UNION ALL
SELECT metric || ':' || "Nation" || ':' || "Year" || ':' || "Month", 'Query2', 'query2', q, v
FROM report2, LATERAL (VALUES ('Mean', CAST("Mean" AS VARCHAR)), ('Stddev', CAST("Stddev" AS VARCHAR)),
                               ('Min', CAST("Min" AS VARCHAR)), ('Max', CAST("Max" AS VARCHAR))) t(q, v)
UNION ALL
SELECT "Nation" || ':' || "Year" || ':' || CAST("Position" AS VARCHAR), 'Query3', 'query3', q, v
FROM report3, LATERAL (VALUES ('City', "City"), ('Diffvalue', CAST("Diffvalue" AS VARCHAR)),
                               ('Previousposition', CAST("Previousposition" AS VARCHAR)),
                               ('Previousyear', "Previousyear"),
                               ('Previousdiffvalue', CAST("Previousdiffvalue" AS VARCHAR))) t(q, v)
