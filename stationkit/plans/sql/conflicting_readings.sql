-- Station-times with more than one distinct measure tuple.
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
, t AS (SELECT station, datetime_utc, count(*) AS n FROM r WHERE datetime_utc IS NOT NULL
  GROUP BY station, datetime_utc, temperature, rh, dew, rain, wind_direction, wind_speed, wind_gust_speed)
SELECT station, datetime_utc, sum(n)::BIGINT AS readings, count(*) AS versions FROM t
GROUP BY station, datetime_utc HAVING count(*) >= 2
