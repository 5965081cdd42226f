-- The first 10,000 fare model rows in trip_id order.
SELECT * FROM fare_model_frame ORDER BY trip_id LIMIT 10000
