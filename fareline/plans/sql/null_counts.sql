-- Nulls in each required raw column (NaN is not null).
SELECT CAST(count_if(tpep_pickup_datetime IS NULL) AS BIGINT) AS tpep_pickup_datetime,
       CAST(count_if(tpep_dropoff_datetime IS NULL) AS BIGINT) AS tpep_dropoff_datetime,
       CAST(count_if(passenger_count IS NULL) AS BIGINT) AS passenger_count,
       CAST(count_if(trip_distance IS NULL) AS BIGINT) AS trip_distance,
       CAST(count_if(payment_type IS NULL) AS BIGINT) AS payment_type,
       CAST(count_if(fare_amount IS NULL) AS BIGINT) AS fare_amount,
       CAST(count_if(total_amount IS NULL) AS BIGINT) AS total_amount
FROM yellow_trips
