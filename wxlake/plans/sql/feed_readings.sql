-- Expected results in DuckDB SQL, stated independently of the Spark plans.
-- Common table expressions over the tables feed_lines, city_attributes,
-- zone_polygons, country_polygons and country_names:
--   lines       every line without one trailing carriage return
--   landed      landed data files (earliest copy per base name) and header
--   data_lines  lines after line 1 that differ from the header, as cells
--   cells       one raw cell per data line and header city
--   dim         the city dimension; usable: rows with nation and timezone
--   checked     cells with the first rejection reason (null when kept)
--   readings    cleaned, localized readings of the four metrics
WITH
lines AS (
    SELECT file_path, provider, line_no, landed_at,
           regexp_extract(file_path, '[^/]*$') AS file_name,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM feed_lines
),
data_files AS (
    SELECT file_path, file_name, provider, landed_at, text AS header,
           CASE WHEN starts_with(file_name, 'temperature_') THEN 'temperature'
                WHEN starts_with(file_name, 'humidity_') THEN 'humidity'
                WHEN starts_with(file_name, 'pressure_') THEN 'pressure'
                WHEN starts_with(file_name, 'weather_description_') THEN 'weather_description' END AS metric
    FROM lines
    WHERE line_no = 1 AND suffix(file_name, '.csv')
      AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
),
landed AS (
    SELECT d.*,
           list_transform(
               regexp_extract_all(',' || d.header, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND suffix(c, '"')
                              THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS header_cells
    FROM data_files d
    JOIN (SELECT file_name, min(landed_at) AS first_at FROM data_files GROUP BY file_name) f
      ON d.file_name = f.file_name AND d.landed_at = f.first_at
    WHERE d.metric IS NOT NULL
),
data_lines AS (
    SELECT h.file_path, h.provider, h.metric, l.line_no, l.text, h.header_cells,
           list_transform(
               regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND suffix(c, '"')
                              THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS cells
    FROM landed h
    JOIN lines l ON l.file_path = h.file_path AND l.line_no > 1 AND l.text <> h.header
),
cells AS (
    SELECT file_path, provider, line_no, metric, cells[1] AS time_text,
           header_cells[i + 1] AS city, cells[i + 1] AS raw
    FROM (SELECT *, unnest(range(1, len(header_cells))) AS i FROM data_lines)
),
city_rows AS (
    SELECT city, latitude AS latitude_text, longitude AS longitude_text,
           TRY_CAST(trim(latitude) AS DOUBLE) AS latitude,
           TRY_CAST(trim(longitude) AS DOUBLE) AS longitude
    FROM city_attributes
),
valid_cities AS (
    SELECT city, latitude, longitude
    FROM city_rows
    WHERE NOT (coalesce(city = 'City', false) AND coalesce(latitude_text = 'Latitude', false)
               AND coalesce(longitude_text = 'Longitude', false))
      AND city IS NOT NULL AND city <> ''
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
polygons AS (
    SELECT 'zone' AS layer, polygon_id, rings FROM zone_polygons
    UNION ALL
    SELECT 'country' AS layer, polygon_id, rings FROM country_polygons
),
poly_rings AS (
    SELECT layer, polygon_id, unnest(rings) AS ring FROM polygons
),
edges AS (
    SELECT layer, polygon_id,
           ring[i][1] AS x1, ring[i][2] AS y1,
           ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
    FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM poly_rings)
),
points AS (
    SELECT DISTINCT city, latitude, longitude FROM valid_cities
),
inside AS (
    SELECT p.city, p.latitude, p.longitude, e.layer, e.polygon_id
    FROM points p
    JOIN edges e
      ON (e.y1 > p.latitude) <> (e.y2 > p.latitude)
     AND p.longitude < (e.x2 - e.x1) * (p.latitude - e.y1) / nullif(e.y2 - e.y1, 0) + e.x1
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
located AS (
    SELECT p.city, p.latitude, p.longitude,
           min(i.polygon_id) FILTER (WHERE i.layer = 'zone') AS zone_id,
           min(i.polygon_id) FILTER (WHERE i.layer = 'country') AS country_id
    FROM points p
    LEFT JOIN inside i USING (city, latitude, longitude)
    GROUP BY ALL
),
dim AS (
    SELECT v.city, v.latitude, v.longitude, z.timezone,
           upper(c.country_code) AS country_code,
           CASE WHEN c.country_code IS NOT NULL THEN coalesce(n.nation, upper(c.country_code)) END AS nation
    FROM valid_cities v
    JOIN located l USING (city, latitude, longitude)
    LEFT JOIN zone_polygons z ON z.polygon_id = l.zone_id
    LEFT JOIN country_polygons c ON c.polygon_id = l.country_id
    LEFT JOIN country_names n ON n.country_code = upper(c.country_code)
),
usable AS (
    SELECT city, nation, timezone FROM dim WHERE nation IS NOT NULL AND timezone IS NOT NULL
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts_utc,
           CASE WHEN metric = 'temperature' THEN
                     CASE WHEN contains(raw, '.') THEN TRY_CAST(raw AS DOUBLE)
                          WHEN regexp_matches(raw, '[eE]')
                          THEN TRY_CAST(raw AS DOUBLE) * pow(10, 3 - length(raw))
                          ELSE TRY_CAST(raw || 'E' || CAST(3 - length(raw) AS VARCHAR) AS DOUBLE) END
                WHEN metric IN ('humidity', 'pressure') THEN TRY_CAST(raw AS DOUBLE) END AS num
    FROM cells
),
checked AS (
    SELECT *,
           CASE WHEN ts_utc IS NULL THEN 'bad_time'
                WHEN raw IS NULL OR raw = '' THEN 'empty'
                WHEN metric <> 'weather_description' AND (num IS NULL OR NOT isfinite(num)) THEN 'not_numeric'
                WHEN metric = 'humidity' AND NOT (num BETWEEN 0 AND 100) THEN 'out_of_range'
                WHEN metric = 'pressure' AND NOT (num BETWEEN 750 AND 1200) THEN 'out_of_range'
                WHEN city NOT IN (SELECT city FROM usable) THEN 'unknown_city' END AS reason
    FROM typed
),
readings AS (
    SELECT j.metric, j.city, u.nation, j.ts_utc,
           timezone(u.timezone, timezone('UTC', j.ts_utc)) AS ts_local,
           CASE WHEN j.metric <> 'weather_description' THEN j.num END AS value,
           CASE WHEN j.metric = 'weather_description' THEN j.raw END AS condition,
           u.timezone, j.file_path, j.line_no
    FROM checked j
    JOIN usable u USING (city)
    WHERE j.reason IS NULL
)
