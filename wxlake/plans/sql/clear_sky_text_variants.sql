SELECT raw AS text, count(*) AS cells, count(DISTINCT city) AS cities
FROM cells
WHERE metric = 'weather_description' AND raw IS NOT NULL AND raw <> '' AND raw <> 'sky is clear'
  AND lower(regexp_replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'sky is clear'
GROUP BY raw
