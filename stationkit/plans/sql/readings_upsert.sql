-- Latest landed reading per (station, time).
WITH r AS (
  SELECT station, datetime_utc,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(rh) THEN NULL ELSE rh END AS rh,
    CASE WHEN isnan(dew) THEN NULL ELSE dew END AS dew,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END AS wind_direction,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN isnan(wind_gust_speed) THEN NULL ELSE wind_gust_speed END AS wind_gust_speed,
    reading_id, received_at,
    row_number() OVER (PARTITION BY station, datetime_utc ORDER BY received_at DESC, reading_id DESC) AS k
  FROM readings WHERE datetime_utc IS NOT NULL)
SELECT station, datetime_utc, temperature, rh, dew, rain, wind_direction, wind_speed, wind_gust_speed, reading_id, received_at
FROM r WHERE k = 1
