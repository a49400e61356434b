-- Daily rain against the rain the half-hour hourly rule keeps.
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
d AS (SELECT station, CAST(ts AS DATE) AS day, coalesce(sum(rain), 0) AS rain_all,
  coalesce(sum(rain) FILTER (WHERE ts <= date_trunc('hour', ts) + INTERVAL 30 MINUTE), 0) AS rain_half_hour
  FROM u GROUP BY 1, 2)
SELECT station, day, rain_all, rain_half_hour, rain_all - rain_half_hour AS rain_left_out FROM d
