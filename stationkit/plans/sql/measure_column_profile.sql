-- Non-NULL and distinct value counts per measure.
WITH r AS (
  SELECT reading_id, station, datetime_utc,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(rh) THEN NULL ELSE rh END AS rh,
    CASE WHEN isnan(dew) THEN NULL ELSE dew END AS dew,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN isnan(wind_gust_speed) THEN NULL ELSE wind_gust_speed END AS wind_gust_speed,
    received_at
  FROM readings)
, l AS (
  SELECT m."column", m.v + 0.0 AS v
  FROM r, LATERAL (VALUES ('temperature', temperature), ('rh', rh), ('dew', dew), ('rain', rain),
    ('wind_direction', wind_direction), ('wind_speed', wind_speed), ('wind_gust_speed', wind_gust_speed)) m("column", v))
SELECT "column", count(v) AS non_null, count(DISTINCT v) AS distinct_values, count(DISTINCT v) <= 1 AS dropped
FROM l GROUP BY "column"
