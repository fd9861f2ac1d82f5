SELECT nation, year, city, warm, cold, warm - cold AS diff
FROM (
    SELECT nation, CAST(year(ts_local) AS INTEGER) AS year, city,
           avg(value) FILTER (WHERE month(ts_local) BETWEEN 6 AND 9) AS warm,
           avg(value) FILTER (WHERE month(ts_local) BETWEEN 1 AND 4) AS cold
    FROM readings WHERE metric = 'temperature' AND hour(ts_local) BETWEEN 12 AND 15
    GROUP BY ALL
)
WHERE warm IS NOT NULL AND cold IS NOT NULL
