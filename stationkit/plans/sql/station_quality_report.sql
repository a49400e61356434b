-- Quality report of the raw readings per station and measure, plus all stations.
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
, l AS (SELECT station, m."column", m.v FROM r, LATERAL (VALUES ('temperature', temperature), ('rh', rh), ('dew', dew),
  ('rain', rain), ('wind_direction', wind_direction), ('wind_speed', wind_speed), ('wind_gust_speed', wind_gust_speed)) m("column", v)),
s AS (
  SELECT 'station' AS scope, station, "column", count(*) AS n, count(v) AS k, avg(v) AS mean, min(v) AS mn, max(v) AS mx,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3
  FROM l GROUP BY station, "column"
  UNION ALL
  SELECT 'all', 'ALL_STATIONS', "column", count(*), count(v), avg(v), min(v), max(v),
    quantile_cont(v, 0.25), quantile_cont(v, 0.5), quantile_cont(v, 0.75)
  FROM l GROUP BY "column")
SELECT scope, station, "column", n AS total_rows, n - k AS missing_count,
  round_even(round(100.0 * (n - k) / n * 100, 6), 0) / 100 + 0.0 AS missing_percent,
  k AS original_data_count, 0::BIGINT AS interpolated_count, 0::BIGINT AS forward_backward_filled_count,
  0::BIGINT AS calculated_count, 0::BIGINT AS total_imputed_count, 0.0::DOUBLE AS imputation_percent,
  round_even(round(mean * 100, 6), 0) / 100 + 0.0 AS mean,
  round_even(round(med * 100, 6), 0) / 100 + 0.0 AS median,
  round_even(round(mn * 100, 6), 0) / 100 + 0.0 AS min,
  round_even(round(mx * 100, 6), 0) / 100 + 0.0 AS max,
  round_even(round(q1 * 100, 6), 0) / 100 + 0.0 AS q1,
  round_even(round(q3 * 100, 6), 0) / 100 + 0.0 AS q3,
  round_even(round((q3 - q1) * 100, 6), 0) / 100 + 0.0 AS iqr
FROM s
