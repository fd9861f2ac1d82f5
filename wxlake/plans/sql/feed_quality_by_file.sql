, all_lines AS (
    SELECT h.file_path, l.text, l.text = h.header AS is_header, len(h.header_cells) AS width,
           list_transform(
               regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND suffix(c, '"')
                              THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS cells
    FROM landed h JOIN lines l ON l.file_path = h.file_path AND l.line_no > 1
), per_file AS (
    SELECT file_path,
           count(*) FILTER (WHERE NOT is_header) AS data_lines,
           count(*) FILTER (WHERE is_header) AS header_repeats,
           count(*) FILTER (WHERE NOT is_header AND (NOT regexp_full_match(cells[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                  OR try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') IS NULL)) AS bad_times,
           count(*) FILTER (WHERE NOT is_header AND len(cells) < width) AS short_lines,
           count(*) FILTER (WHERE NOT is_header AND len(cells) > width) AS long_lines,
           count(*) FILTER (WHERE NOT is_header) - count(DISTINCT text) FILTER (WHERE NOT is_header) AS repeated_lines,
           sum(CASE WHEN is_header THEN 0 ELSE
               len(list_filter(range(2, width + 1), lambda i: coalesce(cells[i], '') = '')) END) AS empty_cells
    FROM all_lines GROUP BY file_path
), unknown AS (
    SELECT file_path, count(*) FILTER (WHERE city NOT IN (SELECT city FROM usable)) AS unknown_cities
    FROM (SELECT file_path, unnest(header_cells[2:]) AS city FROM landed)
    GROUP BY file_path
)
SELECT h.file_path, h.metric,
       coalesce(p.data_lines, 0) AS data_lines, coalesce(p.header_repeats, 0) AS header_repeats,
       coalesce(p.bad_times, 0) AS bad_times, coalesce(p.short_lines, 0) AS short_lines,
       coalesce(p.long_lines, 0) AS long_lines, coalesce(p.repeated_lines, 0) AS repeated_lines,
       CAST(coalesce(p.empty_cells, 0) AS BIGINT) AS empty_cells, coalesce(u.unknown_cities, 0) AS unknown_cities
FROM landed h
LEFT JOIN per_file p ON p.file_path = h.file_path
LEFT JOIN unknown u ON u.file_path = h.file_path
