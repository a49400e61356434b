-- Runs of consecutive NULLs per station series and measure (islands by row-number difference).
WITH r AS (
  SELECT reading_id, station, datetime_utc,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(rh) THEN NULL ELSE rh END AS rh,
    CASE WHEN isnan(dew) THEN NULL ELSE dew END AS dew,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN isnan(wind_gust_speed) THEN NULL ELSE wind_gust_speed END AS wind_gust_speed
  FROM readings WHERE datetime_utc IS NOT NULL),
l AS (
  SELECT station, reading_id, datetime_utc, m.measure, m.v FROM r, LATERAL (VALUES
    ('temperature', temperature), ('rh', rh), ('dew', dew), ('rain', rain),
    ('wind_direction', wind_direction), ('wind_speed', wind_speed), ('wind_gust_speed', wind_gust_speed)) m(measure, v)),
o AS (
  SELECT *,
    lag(datetime_utc) OVER w AS prev_t,
    lead(datetime_utc) OVER w AS next_t,
    row_number() OVER w AS n,
    row_number() OVER (PARTITION BY station, measure, v IS NULL ORDER BY datetime_utc, reading_id) AS k
  FROM l
  WINDOW w AS (PARTITION BY station, measure ORDER BY datetime_utc, reading_id))
SELECT station, measure,
  list(reading_id ORDER BY n)[1] AS first_reading_id,
  min(datetime_utc) AS gap_start, max(datetime_utc) AS gap_end, count(*) AS rows,
  list(prev_t ORDER BY n)[1] AS prev_time,
  list(next_t ORDER BY n DESC)[1] AS next_time
FROM o WHERE v IS NULL
GROUP BY station, measure, n - k
