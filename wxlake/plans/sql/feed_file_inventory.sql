, files AS (
    SELECT file_path, min(file_name) AS file_name, min(provider) AS provider, min(landed_at) AS landed_at,
           count(*) AS lines, min(text) FILTER (WHERE line_no = 1) AS header
    FROM lines GROUP BY file_path
), kinds AS (
    SELECT *, suffix(file_name, '.csv') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_') AS is_data
    FROM files
)
SELECT k.file_path, k.file_name, k.provider, k.is_data,
       CASE WHEN k.is_data AND regexp_extract(k.file_name, '^(.*?)_b', 1) <> ''
            THEN regexp_extract(k.file_name, '^(.*?)_b', 1) END AS metric,
       coalesce(k.is_data AND k.landed_at = f.first_at, false) AS landed,
       k.lines,
       CASE WHEN k.is_data THEN CAST(len(regexp_extract_all(',' || k.header, ',("(?:[^"]|"")*"|[^,]*)', 1)) - 1 AS INTEGER) END AS header_cities,
       k.landed_at
FROM kinds k
LEFT JOIN (SELECT file_name, min(landed_at) AS first_at FROM kinds WHERE is_data GROUP BY file_name) f
  ON f.file_name = k.file_name
