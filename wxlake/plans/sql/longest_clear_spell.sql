, clear AS (
    SELECT city, CAST(ts_local AS DATE) AS day FROM readings
    WHERE metric = 'weather_description' AND condition = 'sky is clear'
    GROUP BY ALL HAVING count(*) >= 18
), runs AS (
    SELECT city, min(day) AS start_date, count(*) AS spell_days
    FROM (SELECT city, day, day - CAST(row_number() OVER (PARTITION BY city ORDER BY day) AS INTEGER) AS grp FROM clear)
    GROUP BY city, grp
)
SELECT city, year, CAST(spell_days AS INTEGER) AS spell_days, start_date
FROM (
    SELECT city, year(start_date) AS year, spell_days, start_date,
           row_number() OVER (PARTITION BY city, year(start_date) ORDER BY spell_days DESC, start_date) AS rn
    FROM runs
)
WHERE rn = 1
