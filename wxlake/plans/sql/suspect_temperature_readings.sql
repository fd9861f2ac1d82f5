SELECT DISTINCT file_path, line_no, city, ts_utc, raw, value, expected
FROM (
    SELECT file_path, line_no, city, ts_utc, raw, num AS value,
           median(num) OVER (PARTITION BY city ORDER BY ts_utc
                             RANGE BETWEEN INTERVAL 12 HOURS PRECEDING AND INTERVAL 12 HOURS FOLLOWING) AS expected
    FROM checked WHERE metric = 'temperature' AND reason IS NULL
)
WHERE abs(value - expected) > 20
