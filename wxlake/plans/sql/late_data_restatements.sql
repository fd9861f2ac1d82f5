, with_file AS (
    SELECT r.*, f.file_name, f.landed_at,
           f.landed_at > CAST(strptime(regexp_extract(f.file_name, '_(\d{6})\.csv$', 1) || '01', '%Y%m%d') AS TIMESTAMP)
                          + INTERVAL 1 MONTH + INTERVAL 7 DAY AS late
    FROM readings r JOIN data_files f USING (file_path)
    WHERE r.metric = 'temperature'
)
SELECT nation, CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month,
       count(*) FILTER (WHERE NOT late) AS on_time_readings,
       count(*) FILTER (WHERE late) AS late_readings,
       CAST(sign(CAST(sum(CAST(value AS DECIMAL(24,12))) FILTER (WHERE NOT late) * 1000000000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(value AS DECIMAL(24,12))) FILTER (WHERE NOT late) * 1000000000000 AS HUGEINT)) + (CAST(count(value) FILTER (WHERE NOT late) AS HUGEINT) * 10000000)) // (2 * (CAST(count(value) FILTER (WHERE NOT late) AS HUGEINT) * 10000000))) AS DOUBLE) / 100000 AS on_time_mean,
       CAST(sign(CAST(sum(CAST(value AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(value AS DECIMAL(24,12))) * 1000000000000 AS HUGEINT)) + (CAST(count(value) AS HUGEINT) * 10000000)) // (2 * (CAST(count(value) AS HUGEINT) * 10000000))) AS DOUBLE) / 100000 AS all_mean
FROM with_file
GROUP BY ALL
HAVING count(*) FILTER (WHERE late) > 0
