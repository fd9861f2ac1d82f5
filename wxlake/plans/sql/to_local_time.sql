SELECT city, timezone, ts_utc, ts_local, CAST(date_diff('minute', ts_utc, ts_local) AS INTEGER) AS offset_minutes
FROM (SELECT DISTINCT city, timezone, ts_utc, ts_local FROM readings WHERE metric = 'temperature')
