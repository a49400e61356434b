-- Share of missing values per station series and measure, and the fill gate.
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
, l AS (SELECT station, m.measure, m.v FROM r, LATERAL (VALUES ('temperature', temperature), ('rh', rh), ('dew', dew),
  ('rain', rain), ('wind_direction', wind_direction), ('wind_speed', wind_speed), ('wind_gust_speed', wind_gust_speed)) m(measure, v)
  WHERE datetime_utc IS NOT NULL)
SELECT station, measure, count(*) AS rows, count(*) - count(v) AS missing,
  100.0 * (count(*) - count(v)) / count(*) AS missing_pct, 100.0 * (count(*) - count(v)) / count(*) < 25 AS eligible
FROM l GROUP BY station, measure
