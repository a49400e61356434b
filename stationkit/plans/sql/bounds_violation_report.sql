-- Out-of-range counts per station and bounded measure.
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
, l AS (
  SELECT station, m.measure, m.v, m.lo, m.hi FROM r, LATERAL (VALUES
    ('temperature', temperature, -40.0, 40.0), ('dew', dew, -100.0, 100.0), ('rh', rh, 0.0, 100.0)) m(measure, v, lo, hi))
SELECT station, measure, count(*) FILTER (WHERE v < lo) AS below, count(*) FILTER (WHERE v > hi) AS above,
  min(v) AS min_value, max(v) AS max_value
FROM l GROUP BY station, measure
HAVING count(*) FILTER (WHERE v < lo OR v > hi) > 0
