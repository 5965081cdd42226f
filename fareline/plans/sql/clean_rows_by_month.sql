-- Clean rows per pickup month.
SELECT pickup_month, CAST(count(*) AS BIGINT) AS row_count FROM clean_trips GROUP BY pickup_month ORDER BY pickup_month
