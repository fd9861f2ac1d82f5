SELECT time_text, ts_utc, ts_utc IS NOT NULL AS valid, lines
FROM (
    SELECT cells[1] AS time_text, count(*) AS lines,
           CASE WHEN regexp_full_match(cells[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') END AS ts_utc
    FROM data_lines GROUP BY cells[1]
)
