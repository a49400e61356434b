-- Station daily mean temperature against the mean of the other stations that day.
WITH s AS (SELECT station, CAST(timezone('UTC', datetime_utc) AS DATE) AS day, avg(temperature) AS station_mean
  FROM readings WHERE datetime_utc IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1, 2)
SELECT a.station, a.day, a.station_mean, count(b.station) AS others, avg(b.station_mean) AS others_mean,
  a.station_mean - avg(b.station_mean) AS deviation
FROM s a LEFT JOIN s b ON a.day = b.day AND a.station <> b.station
GROUP BY a.station, a.day, a.station_mean
