SELECT metric, city, last_reading,
       date_diff('hour', last_reading, max(last_reading) OVER (PARTITION BY metric)) AS hours_behind
FROM (SELECT metric, city, max(ts_utc) AS last_reading FROM readings GROUP BY metric, city)
