-- Daily rollup of all gap-filled, bounded observations.
WITH raw AS (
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
  FROM raw),
a AS (
  SELECT *,
    last_value(CASE WHEN temperature IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS temperature_pn,
    first_value(CASE WHEN temperature IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS temperature_nn,
    last_value(CASE WHEN temperature IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS temperature_pt,
    first_value(CASE WHEN temperature IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS temperature_nt,
    last_value(CASE WHEN temperature IS NOT NULL THEN temperature END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS temperature_pv,
    first_value(CASE WHEN temperature IS NOT NULL THEN temperature END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS temperature_nv,
    last_value(CASE WHEN rh IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rh_pn,
    first_value(CASE WHEN rh IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rh_nn,
    last_value(CASE WHEN rh IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rh_pt,
    first_value(CASE WHEN rh IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rh_nt,
    last_value(CASE WHEN rh IS NOT NULL THEN rh END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rh_pv,
    first_value(CASE WHEN rh IS NOT NULL THEN rh END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rh_nv,
    last_value(CASE WHEN dew IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dew_pn,
    first_value(CASE WHEN dew IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS dew_nn,
    last_value(CASE WHEN dew IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dew_pt,
    first_value(CASE WHEN dew IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS dew_nt,
    last_value(CASE WHEN dew IS NOT NULL THEN dew END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dew_pv,
    first_value(CASE WHEN dew IS NOT NULL THEN dew END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS dew_nv,
    last_value(CASE WHEN rain IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rain_pn,
    first_value(CASE WHEN rain IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rain_nn,
    last_value(CASE WHEN rain IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rain_pt,
    first_value(CASE WHEN rain IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rain_nt,
    last_value(CASE WHEN rain IS NOT NULL THEN rain END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rain_pv,
    first_value(CASE WHEN rain IS NOT NULL THEN rain END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rain_nv,
    last_value(CASE WHEN wind_direction IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wind_direction_pn,
    first_value(CASE WHEN wind_direction IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS wind_direction_nn,
    last_value(CASE WHEN wind_direction IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wind_direction_pt,
    first_value(CASE WHEN wind_direction IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS wind_direction_nt,
    last_value(CASE WHEN wind_direction IS NOT NULL THEN wind_direction END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wind_direction_pv,
    first_value(CASE WHEN wind_direction IS NOT NULL THEN wind_direction END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS wind_direction_nv,
    last_value(CASE WHEN wind_speed IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wind_speed_pn,
    first_value(CASE WHEN wind_speed IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS wind_speed_nn,
    last_value(CASE WHEN wind_speed IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wind_speed_pt,
    first_value(CASE WHEN wind_speed IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS wind_speed_nt,
    last_value(CASE WHEN wind_speed IS NOT NULL THEN wind_speed END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wind_speed_pv,
    first_value(CASE WHEN wind_speed IS NOT NULL THEN wind_speed END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS wind_speed_nv,
    last_value(CASE WHEN wind_gust_speed IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wind_gust_speed_pn,
    first_value(CASE WHEN wind_gust_speed IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS wind_gust_speed_nn,
    last_value(CASE WHEN wind_gust_speed IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wind_gust_speed_pt,
    first_value(CASE WHEN wind_gust_speed IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS wind_gust_speed_nt,
    last_value(CASE WHEN wind_gust_speed IS NOT NULL THEN wind_gust_speed END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wind_gust_speed_pv,
    first_value(CASE WHEN wind_gust_speed IS NOT NULL THEN wind_gust_speed END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS wind_gust_speed_nv
  FROM s),
b AS (
  SELECT reading_id, station, datetime_utc, n, ok_temperature, ok_rh, ok_dew, ok_rain, ok_wind_direction, ok_wind_speed, ok_wind_gust_speed, temperature, rh, dew, rain, wind_direction, wind_speed, wind_gust_speed,
    CASE WHEN temperature IS NULL AND ok_temperature AND ((temperature_pn IS NOT NULL AND n - temperature_pn <= 3) OR (temperature_nn IS NOT NULL AND temperature_nn - n <= 3)) THEN
      CASE WHEN temperature_pn IS NOT NULL AND temperature_nn IS NOT NULL THEN
        CASE WHEN temperature_nt = temperature_pt THEN temperature_nv ELSE temperature_pv + (temperature_nv - temperature_pv) * (t - temperature_pt) / (temperature_nt - temperature_pt) END
      WHEN temperature_pn IS NOT NULL THEN temperature_pv ELSE temperature_nv END
    ELSE temperature END AS temperature_t1,
    CASE WHEN rh IS NULL AND ok_rh AND ((rh_pn IS NOT NULL AND n - rh_pn <= 3) OR (rh_nn IS NOT NULL AND rh_nn - n <= 3)) THEN
      CASE WHEN rh_pn IS NOT NULL AND rh_nn IS NOT NULL THEN
        CASE WHEN rh_nt = rh_pt THEN rh_nv ELSE rh_pv + (rh_nv - rh_pv) * (t - rh_pt) / (rh_nt - rh_pt) END
      WHEN rh_pn IS NOT NULL THEN rh_pv ELSE rh_nv END
    ELSE rh END AS rh_t1,
    CASE WHEN dew IS NULL AND ok_dew AND ((dew_pn IS NOT NULL AND n - dew_pn <= 3) OR (dew_nn IS NOT NULL AND dew_nn - n <= 3)) THEN
      CASE WHEN dew_pn IS NOT NULL AND dew_nn IS NOT NULL THEN
        CASE WHEN dew_nt = dew_pt THEN dew_nv ELSE dew_pv + (dew_nv - dew_pv) * (t - dew_pt) / (dew_nt - dew_pt) END
      WHEN dew_pn IS NOT NULL THEN dew_pv ELSE dew_nv END
    ELSE dew END AS dew_t1,
    CASE WHEN rain IS NULL AND ok_rain AND ((rain_pn IS NOT NULL AND n - rain_pn <= 3) OR (rain_nn IS NOT NULL AND rain_nn - n <= 3)) THEN
      CASE WHEN rain_pn IS NOT NULL AND rain_nn IS NOT NULL THEN
        CASE WHEN rain_nt = rain_pt THEN rain_nv ELSE rain_pv + (rain_nv - rain_pv) * (t - rain_pt) / (rain_nt - rain_pt) END
      WHEN rain_pn IS NOT NULL THEN rain_pv ELSE rain_nv END
    ELSE rain END AS rain_t1,
    CASE WHEN wind_direction IS NULL AND ok_wind_direction AND ((wind_direction_pn IS NOT NULL AND n - wind_direction_pn <= 3) OR (wind_direction_nn IS NOT NULL AND wind_direction_nn - n <= 3)) THEN
      CASE WHEN wind_direction_pn IS NOT NULL AND wind_direction_nn IS NOT NULL THEN
        CASE WHEN wind_direction_nt = wind_direction_pt THEN wind_direction_nv ELSE wind_direction_pv + (wind_direction_nv - wind_direction_pv) * (t - wind_direction_pt) / (wind_direction_nt - wind_direction_pt) END
      WHEN wind_direction_pn IS NOT NULL THEN wind_direction_pv ELSE wind_direction_nv END
    ELSE wind_direction END AS wind_direction_t1,
    CASE WHEN wind_speed IS NULL AND ok_wind_speed AND ((wind_speed_pn IS NOT NULL AND n - wind_speed_pn <= 3) OR (wind_speed_nn IS NOT NULL AND wind_speed_nn - n <= 3)) THEN
      CASE WHEN wind_speed_pn IS NOT NULL AND wind_speed_nn IS NOT NULL THEN
        CASE WHEN wind_speed_nt = wind_speed_pt THEN wind_speed_nv ELSE wind_speed_pv + (wind_speed_nv - wind_speed_pv) * (t - wind_speed_pt) / (wind_speed_nt - wind_speed_pt) END
      WHEN wind_speed_pn IS NOT NULL THEN wind_speed_pv ELSE wind_speed_nv END
    ELSE wind_speed END AS wind_speed_t1,
    CASE WHEN wind_gust_speed IS NULL AND ok_wind_gust_speed AND ((wind_gust_speed_pn IS NOT NULL AND n - wind_gust_speed_pn <= 3) OR (wind_gust_speed_nn IS NOT NULL AND wind_gust_speed_nn - n <= 3)) THEN
      CASE WHEN wind_gust_speed_pn IS NOT NULL AND wind_gust_speed_nn IS NOT NULL THEN
        CASE WHEN wind_gust_speed_nt = wind_gust_speed_pt THEN wind_gust_speed_nv ELSE wind_gust_speed_pv + (wind_gust_speed_nv - wind_gust_speed_pv) * (t - wind_gust_speed_pt) / (wind_gust_speed_nt - wind_gust_speed_pt) END
      WHEN wind_gust_speed_pn IS NOT NULL THEN wind_gust_speed_pv ELSE wind_gust_speed_nv END
    ELSE wind_gust_speed END AS wind_gust_speed_t1
  FROM a),
c AS (
  SELECT *,
    last_value(CASE WHEN temperature_t1 IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_temperature_pn,
    first_value(CASE WHEN temperature_t1 IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS c_temperature_nn,
    last_value(CASE WHEN temperature_t1 IS NOT NULL THEN temperature_t1 END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_temperature_pv,
    first_value(CASE WHEN temperature_t1 IS NOT NULL THEN temperature_t1 END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS c_temperature_nv,
    last_value(CASE WHEN dew_t1 IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_dew_pn,
    first_value(CASE WHEN dew_t1 IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS c_dew_nn,
    last_value(CASE WHEN dew_t1 IS NOT NULL THEN dew_t1 END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_dew_pv,
    first_value(CASE WHEN dew_t1 IS NOT NULL THEN dew_t1 END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS c_dew_nv,
    last_value(CASE WHEN rh_t1 IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_rh_pn,
    first_value(CASE WHEN rh_t1 IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS c_rh_nn,
    last_value(CASE WHEN rh_t1 IS NOT NULL THEN rh_t1 END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_rh_pv,
    first_value(CASE WHEN rh_t1 IS NOT NULL THEN rh_t1 END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS c_rh_nv,
    last_value(CASE WHEN wind_speed_t1 IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_wind_speed_pn,
    first_value(CASE WHEN wind_speed_t1 IS NOT NULL THEN n END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS c_wind_speed_nn,
    last_value(CASE WHEN wind_speed_t1 IS NOT NULL THEN wind_speed_t1 END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_wind_speed_pv,
    first_value(CASE WHEN wind_speed_t1 IS NOT NULL THEN wind_speed_t1 END IGNORE NULLS) OVER (PARTITION BY station ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS c_wind_speed_nv
  FROM b),
t2 AS (
  SELECT reading_id, station, datetime_utc, ok_rain, ok_rh, ok_wind_gust_speed,
    CASE WHEN temperature_t1 IS NULL AND ok_temperature AND c_temperature_pn IS NOT NULL AND n - c_temperature_pn <= 6 THEN c_temperature_pv
      WHEN temperature_t1 IS NULL AND ok_temperature AND c_temperature_nn IS NOT NULL AND c_temperature_nn - n <= 3 THEN c_temperature_nv
      ELSE temperature_t1 END AS temperature,
    CASE WHEN rh_t1 IS NULL AND ok_rh AND c_rh_pn IS NOT NULL AND n - c_rh_pn <= 6 THEN c_rh_pv
      WHEN rh_t1 IS NULL AND ok_rh AND c_rh_nn IS NOT NULL AND c_rh_nn - n <= 3 THEN c_rh_nv
      ELSE rh_t1 END AS rh,
    CASE WHEN dew_t1 IS NULL AND ok_dew AND c_dew_pn IS NOT NULL AND n - c_dew_pn <= 6 THEN c_dew_pv
      WHEN dew_t1 IS NULL AND ok_dew AND c_dew_nn IS NOT NULL AND c_dew_nn - n <= 3 THEN c_dew_nv
      ELSE dew_t1 END AS dew,
    rain_t1 AS rain,
    wind_direction_t1 AS wind_direction,
    CASE WHEN wind_speed_t1 IS NULL AND ok_wind_speed AND c_wind_speed_pn IS NOT NULL AND n - c_wind_speed_pn <= 6 THEN c_wind_speed_pv
      WHEN wind_speed_t1 IS NULL AND ok_wind_speed AND c_wind_speed_nn IS NOT NULL AND c_wind_speed_nn - n <= 3 THEN c_wind_speed_nv
      ELSE wind_speed_t1 END AS wind_speed,
    wind_gust_speed_t1 AS wind_gust_speed
FROM c),
t3 AS (
  SELECT reading_id, station, datetime_utc, temperature, dew, wind_direction, wind_speed,
    CASE WHEN rh IS NULL AND ok_rh AND temperature IS NOT NULL AND dew IS NOT NULL THEN
      least(greatest(100 * exp(17.625 * dew / (243.04 + dew)) / exp(17.625 * temperature / (243.04 + temperature)), 0.0), 100.0)
    ELSE rh END AS rh,
    CASE WHEN rain IS NULL AND ok_rain THEN 0.0 ELSE rain END AS rain,
    CASE WHEN wind_gust_speed IS NULL AND ok_wind_gust_speed THEN wind_speed ELSE wind_gust_speed END AS wind_gust_speed
  FROM t2),
nulls_seen AS (
  SELECT
    (SELECT count(*) FROM readings WHERE temperature IS NULL OR isnan(temperature)) > 0 AS has_temperature,
    (SELECT count(*) FROM readings WHERE rh IS NULL OR isnan(rh)) > 0 AS has_rh,
    (SELECT count(*) FROM readings WHERE dew IS NULL OR isnan(dew)) > 0 AS has_dew),
obs AS (
  SELECT reading_id, station, datetime_utc,
    CASE WHEN has_temperature AND NOT (temperature BETWEEN -40 AND 40) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN has_rh AND rh < 0 THEN 0.0 WHEN has_rh AND rh > 100 THEN 100.0 ELSE rh END AS rh,
    CASE WHEN has_dew AND NOT (dew BETWEEN -100 AND 100) THEN NULL ELSE dew END AS dew,
    rain, wind_direction, wind_speed, wind_gust_speed
  FROM t3, nulls_seen),
r AS (SELECT * FROM obs)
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
