-- Station spellings sharing a trimmed, lower-cased key.
WITH s AS (SELECT station, count(*) AS rows, lower(regexp_replace(station, '^\s+|\s+$', '', 'g')) AS station_key
  FROM readings GROUP BY station)
SELECT station_key, station, rows FROM s
WHERE station_key IN (SELECT station_key FROM s GROUP BY station_key HAVING count(*) >= 2)
