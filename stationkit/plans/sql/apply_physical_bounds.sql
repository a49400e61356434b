-- Temperature and dew nulled outside bounds, humidity clipped.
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
SELECT reading_id, station, datetime_utc,
  CASE WHEN temperature BETWEEN -40 AND 40 THEN temperature END AS temperature,
  CASE WHEN rh < 0 THEN 0.0 WHEN rh > 100 THEN 100.0 ELSE rh END AS rh,
  CASE WHEN dew BETWEEN -100 AND 100 THEN dew END AS dew,
  rain, wind_direction, wind_speed, wind_gust_speed
FROM r
