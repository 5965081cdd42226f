-- The first 20 clean trips in trip_id order.
SELECT * FROM clean_trips ORDER BY trip_id LIMIT 20
