-- Hourly weather per station from readings up to half past the hour.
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
, u AS (SELECT *, timezone('UTC', datetime_utc) AS ts FROM r WHERE datetime_utc IS NOT NULL),
h AS (
  SELECT date_trunc('hour', ts) AS hr, station,
    avg(temperature) AS t, avg(dew) AS dew, avg(rh) AS rh, coalesce(sum(rain), 0) AS rain,
    (degrees(atan2(avg(sin(radians(wind_direction))), avg(cos(radians(wind_direction))))) + 360) % 360 AS dir,
    avg(wind_speed) AS wind, max(wind_gust_speed) AS gust
  FROM u WHERE TRUE AND ts <= date_trunc('hour', ts) + INTERVAL 30 MINUTE
  GROUP BY 1, 2)
SELECT timezone('UTC', hr) AS datetime_utc, station,
  round_even(round(t * 100, 6), 0) / 100 + 0.0 AS temperature,
  round_even(round(rh * 100, 6), 0) / 100 + 0.0 AS rh,
  round_even(round(dew * 100, 6), 0) / 100 + 0.0 AS dew,
  round_even(round(rain * 100, 6), 0) / 100 + 0.0 AS rain,
  (round_even(round(dir * 100, 6), 0) / 100) % 360 AS wind_direction,
  round_even(round(wind * 100, 6), 0) / 100 + 0.0 AS wind_speed,
  round_even(round(gust * 100, 6), 0) / 100 + 0.0 AS wind_gust_speed
FROM h
