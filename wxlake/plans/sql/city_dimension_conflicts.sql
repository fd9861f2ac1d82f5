SELECT city, count(*) AS rows, count(DISTINCT (latitude, longitude)) AS positions,
       count(DISTINCT timezone) AS timezones, count(DISTINCT nation) AS nations
FROM dim GROUP BY city HAVING count(*) >= 2
