, named AS (
    SELECT file_path, unnest(header_cells[2:]) AS city FROM landed
), unknown AS (
    SELECT city, count(DISTINCT file_path) AS files FROM named
    WHERE city NOT IN (SELECT city FROM usable) GROUP BY city
)
SELECT u.city, u.files,
       (SELECT count(*) FROM cells c WHERE c.city = u.city AND c.raw IS NOT NULL AND c.raw <> '') AS cells,
       (SELECT min(s.city) FROM usable s WHERE lower(trim(s.city)) = lower(trim(u.city))) AS near_match
FROM unknown u
