-- Rows, time range and median sampling interval per station.
WITH t AS (SELECT DISTINCT station, datetime_utc FROM readings WHERE datetime_utc IS NOT NULL),
g AS (SELECT station, epoch_us(datetime_utc) - epoch_us(lag(datetime_utc) OVER (PARTITION BY station ORDER BY datetime_utc)) AS gap FROM t),
m AS (SELECT station, quantile_cont(gap, 0.5) / 1e6 AS median_interval_s FROM g WHERE gap IS NOT NULL GROUP BY station),
b AS (SELECT station, count(*) AS rows, count(*) FILTER (WHERE datetime_utc IS NULL) AS untimed_rows,
  min(datetime_utc) AS first_time, max(datetime_utc) AS last_time FROM readings GROUP BY station)
SELECT b.station, rows, untimed_rows, first_time, last_time, CAST(median_interval_s AS DOUBLE) AS median_interval_s
FROM b LEFT JOIN m USING (station)
