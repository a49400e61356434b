-- Rows per station.
SELECT station, count(*) AS rows FROM readings GROUP BY station
