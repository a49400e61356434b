-- Tier 3 gap fill by rules on the input values: rain 0, gust from wind speed, rh from temperature and dew point.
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
s AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY datetime_utc, reading_id) AS n,
    CAST(epoch_us(datetime_utc) AS DOUBLE) AS t,
    100.0 * count(*) FILTER (WHERE temperature IS NULL) OVER (PARTITION BY station) / count(*) OVER (PARTITION BY station) < 25 AS ok_temperature,
    100.0 * count(*) FILTER (WHERE rh IS NULL) OVER (PARTITION BY station) / count(*) OVER (PARTITION BY station) < 25 AS ok_rh,
    100.0 * count(*) FILTER (WHERE dew IS NULL) OVER (PARTITION BY station) / count(*) OVER (PARTITION BY station) < 25 AS ok_dew,
    100.0 * count(*) FILTER (WHERE rain IS NULL) OVER (PARTITION BY station) / count(*) OVER (PARTITION BY station) < 25 AS ok_rain,
    100.0 * count(*) FILTER (WHERE wind_direction IS NULL) OVER (PARTITION BY station) / count(*) OVER (PARTITION BY station) < 25 AS ok_wind_direction,
    100.0 * count(*) FILTER (WHERE wind_speed IS NULL) OVER (PARTITION BY station) / count(*) OVER (PARTITION BY station) < 25 AS ok_wind_speed,
    100.0 * count(*) FILTER (WHERE wind_gust_speed IS NULL) OVER (PARTITION BY station) / count(*) OVER (PARTITION BY station) < 25 AS ok_wind_gust_speed
  FROM r)
SELECT reading_id, station, datetime_utc, temperature,
  CASE WHEN rh IS NULL AND ok_rh AND temperature IS NOT NULL AND dew IS NOT NULL THEN
    least(greatest(100 * exp(17.625 * dew / (243.04 + dew)) / exp(17.625 * temperature / (243.04 + temperature)), 0.0), 100.0)
  ELSE rh END AS rh,
  dew,
  CASE WHEN rain IS NULL AND ok_rain THEN 0.0 ELSE rain END AS rain,
  wind_direction, wind_speed,
  CASE WHEN wind_gust_speed IS NULL AND ok_wind_gust_speed THEN wind_speed ELSE wind_gust_speed END AS wind_gust_speed
FROM s
