SELECT l.city, l.latitude, l.longitude, l.country_id AS polygon_id, c.country_code
FROM located l LEFT JOIN country_polygons c ON c.polygon_id = l.country_id
