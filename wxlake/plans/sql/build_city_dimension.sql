SELECT city, latitude, longitude, timezone, country_code, nation FROM dim
