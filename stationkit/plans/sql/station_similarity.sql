-- Correlation and mean absolute difference of hourly temperature per station pair.
WITH u AS (SELECT station, timezone('UTC', datetime_utc) AS ts, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM readings WHERE datetime_utc IS NOT NULL),
x AS (SELECT station, date_trunc('hour', ts) AS hr, round_even(round(avg(temperature) * 100, 6), 0) / 100 + 0.0 AS x
  FROM u WHERE ts <= date_trunc('hour', ts) + INTERVAL 30 MINUTE GROUP BY 1, 2 HAVING avg(temperature) IS NOT NULL)
, p AS (SELECT a.station AS station_a, b.station AS station_b, a.x AS xa, b.x AS xb FROM x a JOIN x b ON a.hr = b.hr AND a.station < b.station)
SELECT station_a, station_b, count(*) AS common_hours,
  CASE WHEN stddev_pop(xa) > 0 AND stddev_pop(xb) > 0 THEN corr(xa, xb) END AS correlation,
  avg(abs(xa - xb)) AS mean_abs_diff
FROM p GROUP BY 1, 2 HAVING count(*) >= 168
