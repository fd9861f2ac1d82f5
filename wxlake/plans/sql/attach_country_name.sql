SELECT c.polygon_id, upper(c.country_code) AS country_code, coalesce(n.nation, upper(c.country_code)) AS nation
FROM country_polygons c LEFT JOIN country_names n ON upper(n.country_code) = upper(c.country_code)
