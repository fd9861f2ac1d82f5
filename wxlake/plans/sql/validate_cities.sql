SELECT city, latitude_text AS latitude, longitude_text AS longitude, reason IS NULL AS valid, reason
FROM (
    SELECT *,
           CASE WHEN coalesce(city = 'City', false) AND coalesce(latitude_text = 'Latitude', false)
                     AND coalesce(longitude_text = 'Longitude', false) THEN 'header'
                WHEN city IS NULL OR city = '' THEN 'empty_name'
                WHEN NOT coalesce(latitude BETWEEN -90 AND 90, false) THEN 'bad_latitude'
                WHEN NOT coalesce(longitude BETWEEN -180 AND 180, false) THEN 'bad_longitude' END AS reason
    FROM city_rows
)
