SELECT city, nation, ts_utc, ts_local, condition AS value FROM readings WHERE metric = 'weather_description'
