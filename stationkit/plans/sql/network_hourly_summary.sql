-- Per hour: reporting stations and their temperature mean, min, max and spread.
WITH u AS (SELECT station, timezone('UTC', datetime_utc) AS ts, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM readings WHERE datetime_utc IS NOT NULL),
x AS (SELECT station, date_trunc('hour', ts) AS hr, round_even(round(avg(temperature) * 100, 6), 0) / 100 + 0.0 AS x
  FROM u WHERE ts <= date_trunc('hour', ts) + INTERVAL 30 MINUTE GROUP BY 1, 2 HAVING avg(temperature) IS NOT NULL)
SELECT timezone('UTC', hr) AS datetime_utc, count(*) AS stations, avg(x) AS mean_temp, min(x) AS min_temp, max(x) AS max_temp,
  max(x) - min(x) AS spread
FROM x GROUP BY hr
