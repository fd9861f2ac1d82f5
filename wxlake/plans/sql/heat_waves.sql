, days AS (
    SELECT city, CAST(ts_local AS DATE) AS day, max(value) AS peak
    FROM readings WHERE metric = 'temperature' GROUP BY ALL
), limits AS (
    SELECT a.city, month(a.day) AS month, min(a.peak) AS "limit"
    FROM days a
    WHERE (SELECT 100 * count(*) FILTER (WHERE b.peak <= a.peak) >= 90 * count(*)
           FROM days b WHERE b.city = a.city AND month(b.day) = month(a.day))
    GROUP BY ALL
), hot AS (
    SELECT d.city, d.day, d.peak,
           d.day - CAST(row_number() OVER (PARTITION BY d.city ORDER BY d.day) AS INTEGER) AS run
    FROM days d JOIN limits l ON l.city = d.city AND l.month = month(d.day)
    WHERE d.peak > l."limit"
)
SELECT city, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days, max(peak) AS peak
FROM hot GROUP BY city, run HAVING count(*) >= 3
