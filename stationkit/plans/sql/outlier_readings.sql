-- Values over five spreads and over 1 from the median of the values within three hours.
WITH r AS (SELECT row_number() OVER () AS n, * FROM readings WHERE datetime_utc IS NOT NULL),
v AS (SELECT n, reading_id, station, datetime_utc, 'temperature' AS measure, temperature AS value FROM r
  UNION ALL SELECT n, reading_id, station, datetime_utc, 'dew', dew FROM r
  UNION ALL SELECT n, reading_id, station, datetime_utc, 'rh', rh FROM r),
k AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
w AS (SELECT a.n, a.measure, any_value(a.reading_id) AS reading_id, any_value(a.station) AS station, any_value(a.datetime_utc) AS datetime_utc,
    any_value(a.value) AS value, median(b.value) AS median, list(b.value) AS around
  FROM k a JOIN k b ON a.station = b.station AND a.measure = b.measure
    AND b.datetime_utc BETWEEN a.datetime_utc - INTERVAL 3 HOUR AND a.datetime_utc + INTERVAL 3 HOUR
  GROUP BY a.n, a.measure),
s AS (SELECT *, 1.4826 * list_aggregate(list_transform(around, lambda x: abs(x - median)), 'median') AS spread FROM w)
SELECT reading_id, measure, station, datetime_utc, value, median, spread FROM s
WHERE len(around) >= 5 AND round(abs(value - median), 6) > greatest(1, round(5 * spread, 6))
