-- Raw rows, clean rows, rows removed and the kept share.
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM clean_trips) AS BIGINT) AS clean_rows,
       CAST(count(*) - (SELECT count(*) FROM clean_trips) AS BIGINT) AS rows_removed,
       (SELECT count(*) FROM clean_trips) / NULLIF(count(*), 0)::DOUBLE AS retention_rate
FROM yellow_trips
