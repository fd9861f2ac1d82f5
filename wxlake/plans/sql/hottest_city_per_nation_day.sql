SELECT nation, day, city, max_value, "at"
FROM (
    SELECT nation, CAST(ts_local AS DATE) AS day, city, value AS max_value, ts_local AS "at",
           row_number() OVER (PARTITION BY nation, CAST(ts_local AS DATE) ORDER BY value DESC, city, ts_local) AS rn
    FROM readings WHERE metric = 'temperature'
)
WHERE rn = 1
