-- Silences longer than three median sampling intervals of the station, open ones included.
WITH t AS (SELECT DISTINCT station, datetime_utc AS t FROM readings WHERE datetime_utc IS NOT NULL),
g AS (SELECT station, t, lag(t) OVER (PARTITION BY station ORDER BY t) AS prev FROM t),
m AS (SELECT station, 3 * quantile_cont(epoch_us(t) - epoch_us(prev), 0.5) AS most FROM g WHERE prev IS NOT NULL GROUP BY station),
l AS (SELECT station, max(t) AS last, (SELECT max(t) FROM t) AS now FROM t GROUP BY station)
SELECT station, prev AS last_before, t AS first_after, (epoch_us(t) - epoch_us(prev)) / 1e6 AS duration_s
FROM g JOIN m USING (station) WHERE epoch_us(t) - epoch_us(prev) > most
UNION ALL
SELECT station, last, NULL, (epoch_us(now) - epoch_us(last)) / 1e6
FROM l JOIN m USING (station) WHERE epoch_us(now) - epoch_us(last) > most
