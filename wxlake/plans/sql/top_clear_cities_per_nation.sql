SELECT nation, year, CAST(position AS INTEGER) AS position, city, clear_days
FROM (
    SELECT nation, year, city, clear_days,
           row_number() OVER (PARTITION BY nation, year ORDER BY clear_days DESC, city) AS position
    FROM (
        SELECT nation, year(day) AS year, city, count(*) AS clear_days
        FROM (
            SELECT nation, city, CAST(ts_local AS DATE) AS day FROM readings
            WHERE metric = 'weather_description' AND condition = 'sky is clear'
            GROUP BY ALL HAVING count(*) >= 18
        )
        GROUP BY ALL
    )
)
WHERE position <= 5
