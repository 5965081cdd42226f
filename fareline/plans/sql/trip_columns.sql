-- The trip id and the eleven raw meter columns, unchanged.
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount, total_amount
FROM yellow_trips
