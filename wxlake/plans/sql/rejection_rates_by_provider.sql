SELECT provider, metric, count(*) AS cells,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE reason = 'empty') AS empty,
       count(*) FILTER (WHERE reason = 'not_numeric') AS not_numeric,
       count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range,
       count(*) FILTER (WHERE reason = 'unknown_city') AS unknown_city,
       count(reason) AS rejected,
       count(reason) / count(*) AS share
FROM (SELECT split_part(file_path, '/', 1) AS provider, metric, reason FROM checked)
GROUP BY provider, metric
