SELECT metric, city, nation, ts_utc, ts_local, value, condition FROM readings
