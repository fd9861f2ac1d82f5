, copies AS (
    SELECT file_path, file_name, landed_at,
           row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_path) AS k
    FROM lines
    WHERE line_no = 1 AND suffix(file_name, '.csv') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), pairs AS (
    SELECT c.file_name, c.file_path, f.file_path AS first_path
    FROM copies c JOIN copies f ON f.file_name = c.file_name AND f.k = 1
    WHERE c.k > 1
), old AS (
    SELECT p.file_name, p.file_path, l.line_no, l.text FROM pairs p JOIN lines l ON l.file_path = p.first_path
), new AS (
    SELECT p.file_name, p.file_path, l.line_no, l.text FROM pairs p JOIN lines l ON l.file_path = p.file_path
)
SELECT coalesce(n.file_name, o.file_name) AS file_name, coalesce(n.file_path, o.file_path) AS file_path,
       coalesce(n.line_no, o.line_no) AS line_no, o.text AS landed_line, n.text AS new_line
FROM old o FULL OUTER JOIN new n ON n.file_path = o.file_path AND n.line_no = o.line_no
WHERE o.text IS DISTINCT FROM n.text
