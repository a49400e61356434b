-- Readings landing more than a day after their time, per station.
WITH d AS (SELECT station, epoch(received_at) - epoch(datetime_utc) AS delay FROM readings WHERE datetime_utc IS NOT NULL)
SELECT station, count(*) AS readings, count(*) FILTER (WHERE delay > 86400) AS late,
  100.0 * count(*) FILTER (WHERE delay > 86400) / count(*) AS late_percent,
  CAST(floor(max(delay)) AS BIGINT) AS max_delay_s
FROM d GROUP BY station
