-- Daily weather per station and UTC day from all readings.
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
d AS (
  SELECT date_trunc('day', ts) AS dy, station, coalesce(sum(rain), 0) AS rain,
    (degrees(atan2(avg(sin(radians(wind_direction))), avg(cos(radians(wind_direction))))) + 360) % 360 AS dir,
    max(wind_gust_speed) AS gust,
    min(temperature) AS t1, max(temperature) AS t2, avg(temperature) AS t3,
    min(rh) AS h1, max(rh) AS h2, avg(rh) AS h3,
    min(dew) AS d1, max(dew) AS d2, avg(dew) AS d3,
    min(wind_speed) AS w1, max(wind_speed) AS w2, avg(wind_speed) AS w3
  FROM u GROUP BY 1, 2)
SELECT CAST(dy AS TIMESTAMP) AS datetime_utc, station,
  round_even(round(rain * 100, 6), 0) / 100 + 0.0 AS rain,
  (round_even(round(dir * 100, 6), 0) / 100) % 360 AS wind_direction,
  round_even(round(gust * 100, 6), 0) / 100 + 0.0 AS wind_gust_speed,
  round_even(round(t1 * 100, 6), 0) / 100 + 0.0 AS temperature_min,
  round_even(round(t2 * 100, 6), 0) / 100 + 0.0 AS temperature_max,
  round_even(round(t3 * 100, 6), 0) / 100 + 0.0 AS temperature_mean,
  round_even(round(h1 * 100, 6), 0) / 100 + 0.0 AS rh_min,
  round_even(round(h2 * 100, 6), 0) / 100 + 0.0 AS rh_max,
  round_even(round(h3 * 100, 6), 0) / 100 + 0.0 AS rh_mean,
  round_even(round(d1 * 100, 6), 0) / 100 + 0.0 AS dew_min,
  round_even(round(d2 * 100, 6), 0) / 100 + 0.0 AS dew_max,
  round_even(round(d3 * 100, 6), 0) / 100 + 0.0 AS dew_mean,
  round_even(round(w1 * 100, 6), 0) / 100 + 0.0 AS wind_speed_min,
  round_even(round(w2 * 100, 6), 0) / 100 + 0.0 AS wind_speed_max,
  round_even(round(w3 * 100, 6), 0) / 100 + 0.0 AS wind_speed_mean
FROM d
