-- Trips that repeat an earlier one or that cleaning drops, with every reason.
SELECT trip_id, list_sort(list_filter([
         CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_tpep_pickup_datetime' END,
         CASE WHEN tpep_dropoff_datetime IS NULL THEN 'missing_tpep_dropoff_datetime' END,
         CASE WHEN passenger_count IS NULL THEN 'missing_passenger_count' END,
         CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'missing_trip_distance' END,
         CASE WHEN payment_type IS NULL THEN 'missing_payment_type' END,
         CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'missing_fare_amount' END,
         CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 'missing_total_amount' END,
         CASE WHEN NOT (trip_duration_minutes > 0 AND trip_duration_minutes <= 180) THEN 'range_trip_duration_minutes' END,
         CASE WHEN NOT isnan(trip_distance) AND NOT (trip_distance > 0 AND trip_distance <= 100) THEN 'range_trip_distance' END,
         CASE WHEN NOT (passenger_count BETWEEN 1 AND 6) THEN 'range_passenger_count' END,
         CASE WHEN NOT isnan(fare_amount) AND NOT (fare_amount > 0 AND fare_amount <= 500) THEN 'range_fare_amount' END,
         CASE WHEN NOT isnan(total_amount) AND NOT (total_amount > 0 AND total_amount <= 1000) THEN 'range_total_amount' END,
         CASE WHEN NOT isnan(average_speed_mph) AND NOT (average_speed_mph BETWEEN 1 AND 100) THEN 'range_average_speed_mph' END,
         CASE WHEN NOT isnan(fare_per_mile) AND NOT (fare_per_mile BETWEEN 1 AND 100) THEN 'range_fare_per_mile' END,
         CASE WHEN original_trip_id IS NOT NULL THEN 'repeated' END
       ], lambda r: r IS NOT NULL)) AS reasons,
       original_trip_id
FROM trip_features
JOIN (
  SELECT trip_id, nullif(min(trip_id) OVER (
         PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
           store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
           cbd_congestion_fee
       ), trip_id) AS original_trip_id
  FROM yellow_trips
) USING (trip_id)
WHERE original_trip_id IS NOT NULL OR trip_id NOT IN (SELECT trip_id FROM clean_trips)
