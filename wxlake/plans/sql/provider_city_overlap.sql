SELECT r.metric, r.city, r.ts_utc, count(DISTINCT f.provider) AS providers, count(*) AS readings,
       count(DISTINCT r.value) + count(DISTINCT r.condition) AS distinct_values,
       count(DISTINCT r.value) + count(DISTINCT r.condition) <= 1 AS agree
FROM readings r JOIN data_files f USING (file_path)
GROUP BY r.metric, r.city, r.ts_utc
HAVING count(DISTINCT f.provider) >= 2
