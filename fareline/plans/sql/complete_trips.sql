-- Projected trips whose required fields are present and not NaN.
SELECT * FROM trip_columns
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL AND payment_type IS NOT NULL
  AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
