-- Humidity from temperature and dew point next to the reported humidity.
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
, c AS (SELECT reading_id, rh,
  100 * exp(17.625 * dew / (243.04 + dew)) / exp(17.625 * temperature / (243.04 + temperature)) AS x
  FROM r WHERE temperature IS NOT NULL AND dew IS NOT NULL)
SELECT reading_id, rh, CASE WHEN x < 0 THEN 0.0 WHEN x > 100 THEN 100.0 ELSE x END AS rh_calc,
  rh - CASE WHEN x < 0 THEN 0.0 WHEN x > 100 THEN 100.0 ELSE x END AS rh_diff
FROM c
