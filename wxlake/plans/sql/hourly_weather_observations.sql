, texts AS (
    SELECT city, nation, ts_utc, ts_local, condition,
           row_number() OVER (PARTITION BY city, nation, ts_utc, ts_local ORDER BY count(*) DESC, condition) AS place
    FROM readings WHERE metric = 'weather_description' GROUP BY city, nation, ts_utc, ts_local, condition
)
SELECT r.city, r.nation, r.ts_utc, r.ts_local,
       avg(value) FILTER (WHERE metric = 'temperature') AS temperature,
       avg(value) FILTER (WHERE metric = 'humidity') AS humidity,
       avg(value) FILTER (WHERE metric = 'pressure') AS pressure,
       any_value(t.condition) AS condition, count(*) AS readings
FROM readings r
LEFT JOIN texts t ON t.place = 1 AND t.city = r.city AND t.nation = r.nation AND t.ts_utc = r.ts_utc AND t.ts_local = r.ts_local
GROUP BY r.city, r.nation, r.ts_utc, r.ts_local
