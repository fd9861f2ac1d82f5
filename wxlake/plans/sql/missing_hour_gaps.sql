SELECT metric, city, h + INTERVAL 1 HOUR AS gap_start, date_diff('hour', h, nxt) - 1 AS gap_hours
FROM (
    SELECT metric, city, h, lead(h) OVER (PARTITION BY metric, city ORDER BY h) AS nxt
    FROM (SELECT DISTINCT metric, city, date_trunc('hour', ts_utc) AS h FROM readings)
)
WHERE date_diff('hour', h, nxt) > 1
