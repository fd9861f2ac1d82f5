SELECT city, nation, ts_utc, ts_local, value FROM readings WHERE metric = 'humidity'
