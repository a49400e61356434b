-- The five columns with the most missing values.
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE reading_id IS NULL) AS reading_id,
    count(*) FILTER (WHERE station IS NULL) AS station,
    count(*) FILTER (WHERE datetime_utc IS NULL) AS datetime_utc,
    count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS temperature,
    count(*) FILTER (WHERE rh IS NULL OR isnan(rh)) AS rh,
    count(*) FILTER (WHERE dew IS NULL OR isnan(dew)) AS dew,
    count(*) FILTER (WHERE rain IS NULL OR isnan(rain)) AS rain,
    count(*) FILTER (WHERE wind_direction IS NULL OR isnan(wind_direction)) AS wind_direction,
    count(*) FILTER (WHERE wind_speed IS NULL OR isnan(wind_speed)) AS wind_speed,
    count(*) FILTER (WHERE wind_gust_speed IS NULL OR isnan(wind_gust_speed)) AS wind_gust_speed,
    count(*) FILTER (WHERE received_at IS NULL) AS received_at
  FROM readings),
l AS (
  SELECT m."column", m.k AS missing_count, n FROM c, LATERAL (VALUES
    ('reading_id', reading_id), ('station', station), ('datetime_utc', datetime_utc), ('temperature', temperature),
    ('rh', rh), ('dew', dew), ('rain', rain), ('wind_direction', wind_direction), ('wind_speed', wind_speed),
    ('wind_gust_speed', wind_gust_speed), ('received_at', received_at)) m("column", k)
  WHERE m.k > 0)
SELECT CAST(row_number() OVER (ORDER BY missing_count DESC, "column") AS INTEGER) AS rank, "column", missing_count,
  round_even(round(100.0 * missing_count / n * 100, 6), 0) / 100 + 0.0 AS missing_percent
FROM l
QUALIFY rank <= 5
