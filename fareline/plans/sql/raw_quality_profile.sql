-- Null counts, value ranges and retention of raw trips in one row.
SELECT CAST(count_if(tpep_pickup_datetime IS NULL) AS BIGINT) AS null_tpep_pickup_datetime,
       CAST(count_if(tpep_dropoff_datetime IS NULL) AS BIGINT) AS null_tpep_dropoff_datetime,
       CAST(count_if(passenger_count IS NULL) AS BIGINT) AS null_passenger_count,
       CAST(count_if(trip_distance IS NULL) AS BIGINT) AS null_trip_distance,
       CAST(count_if(payment_type IS NULL) AS BIGINT) AS null_payment_type,
       CAST(count_if(fare_amount IS NULL) AS BIGINT) AS null_fare_amount,
       CAST(count_if(total_amount IS NULL) AS BIGINT) AS null_total_amount,
       min(passenger_count) AS min_passenger_count, max(passenger_count) AS max_passenger_count,
       min(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) AS min_trip_distance, CASE WHEN count_if(isnan(trip_distance)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE max(trip_distance) END AS max_trip_distance,
       min(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS min_fare_amount, CASE WHEN count_if(isnan(fare_amount)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE max(fare_amount) END AS max_fare_amount,
       min(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS min_total_amount, CASE WHEN count_if(isnan(total_amount)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE max(total_amount) END AS max_total_amount,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM clean_trips) AS BIGINT) AS clean_rows,
       CAST(count(*) - (SELECT count(*) FROM clean_trips) AS BIGINT) AS rows_removed,
       (SELECT count(*) FROM clean_trips) / NULLIF(count(*), 0)::DOUBLE AS retention_rate
FROM yellow_trips
