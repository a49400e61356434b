-- One-row profile of the readings table.
SELECT count(*) AS total_rows, 11 AS column_count, count(DISTINCT station) AS station_count,
  min(datetime_utc) AS first_time, max(datetime_utc) AS last_time,
  count(*) FILTER (WHERE datetime_utc IS NULL) AS untimed_rows
FROM readings
