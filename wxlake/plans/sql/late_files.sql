SELECT file_path,
       CASE WHEN regexp_extract(file_name, '^(.*?)_b', 1) <> '' THEN regexp_extract(file_name, '^(.*?)_b', 1) END AS metric,
       data_month, landed_at,
       date_diff('microsecond', CAST(data_month + INTERVAL 1 MONTH AS TIMESTAMP), landed_at) / 86400000000.0 AS days_late
FROM (
    SELECT file_path, file_name, landed_at,
           CAST(strptime(regexp_extract(file_name, '_(\d{6})\.csv$', 1) || '01', '%Y%m%d') AS DATE) AS data_month
    FROM data_files
)
WHERE landed_at > CAST(data_month + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL 7 DAY
