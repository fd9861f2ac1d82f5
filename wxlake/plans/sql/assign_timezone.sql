SELECT l.city, l.latitude, l.longitude, l.zone_id AS polygon_id, z.timezone
FROM located l LEFT JOIN zone_polygons z ON z.polygon_id = l.zone_id
