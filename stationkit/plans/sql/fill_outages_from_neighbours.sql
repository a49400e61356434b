-- Hourly temperature on a full hour grid; absent hours follow the best correlated station that reported.
WITH u AS (SELECT station, timezone('UTC', datetime_utc) AS ts, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM readings WHERE datetime_utc IS NOT NULL),
x AS (SELECT station, date_trunc('hour', ts) AS hr, round_even(round(avg(temperature) * 100, 6), 0) / 100 + 0.0 AS x
  FROM u WHERE ts <= date_trunc('hour', ts) + INTERVAL 30 MINUTE GROUP BY 1, 2 HAVING avg(temperature) IS NOT NULL),
p AS (SELECT a.station, b.station AS neighbour, avg(a.x - b.x) AS moved,
  CASE WHEN stddev_pop(a.x) > 0 AND stddev_pop(b.x) > 0 THEN corr(a.x, b.x) END AS correlation
  FROM x a JOIN x b ON a.hr = b.hr AND a.station <> b.station GROUP BY 1, 2 HAVING count(*) >= 168),
grid AS (SELECT station, unnest(generate_series(min(hr), max(hr), INTERVAL 1 HOUR)) AS hr FROM x GROUP BY station),
absent AS (SELECT * FROM grid ANTI JOIN x USING (station, hr)),
best AS (SELECT a.station, a.hr, n.x + p.moved AS temperature, p.neighbour, p.correlation
  FROM absent a JOIN p ON p.station = a.station AND p.correlation IS NOT NULL JOIN x n ON n.station = p.neighbour AND n.hr = a.hr
  QUALIFY row_number() OVER (PARTITION BY a.station, a.hr ORDER BY round(p.correlation, 12) DESC, p.neighbour) = 1)
SELECT g.station, timezone('UTC', g.hr) AS datetime_utc, coalesce(x.x, b.temperature) AS temperature, b.neighbour, b.correlation
FROM grid g LEFT JOIN x USING (station, hr) LEFT JOIN best b USING (station, hr)
