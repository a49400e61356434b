-- Readings and covered hours per station and UTC day.
WITH u AS (SELECT station, datetime_utc, timezone('UTC', datetime_utc) AS ts FROM readings WHERE datetime_utc IS NOT NULL)
SELECT station, CAST(ts AS DATE) AS day, count(*) AS readings,
  CAST(count(DISTINCT hour(ts)) AS INTEGER) AS hours_with_data,
  CAST(count(DISTINCT hour(ts)) FILTER (WHERE ts <= date_trunc('hour', ts) + INTERVAL 30 MINUTE) AS INTEGER) AS hours_in_rollup,
  min(datetime_utc) AS first_time, max(datetime_utc) AS last_time
FROM u GROUP BY 1, 2
