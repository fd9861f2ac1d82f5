SELECT provider, CAST(year(landed_at) AS INTEGER) AS year, CAST(month(landed_at) AS INTEGER) AS month,
       count(DISTINCT file_path) AS files,
       count(DISTINCT file_path) FILTER (WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')) AS data_files,
       count(*) AS lines
FROM lines GROUP BY ALL
