, diffs AS (
    SELECT nation, year, city, warm - cold AS diff
    FROM (
        SELECT nation, CAST(year(ts_local) AS INTEGER) AS year, city,
               avg(value) FILTER (WHERE month(ts_local) BETWEEN 6 AND 9) AS warm,
               avg(value) FILTER (WHERE month(ts_local) BETWEEN 1 AND 4) AS cold
        FROM readings
        WHERE metric = 'temperature' AND hour(ts_local) BETWEEN 12 AND 15 AND year(ts_local) IN (2016, 2017)
        GROUP BY ALL
    )
    WHERE warm IS NOT NULL AND cold IS NOT NULL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY nation, year ORDER BY diff DESC, city) AS INTEGER) AS position
    FROM diffs
)
SELECT nation, year, list({'position': position, 'city': city, 'diff': diff} ORDER BY position) AS chart
FROM ranked GROUP BY nation, year
