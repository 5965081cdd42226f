-- Complete and valid trips with their features.
SELECT f.* FROM trip_features f
WHERE f.tpep_pickup_datetime IS NOT NULL AND f.tpep_dropoff_datetime IS NOT NULL
  AND f.passenger_count IS NOT NULL AND f.payment_type IS NOT NULL
  AND NOT isnan(f.trip_distance) AND NOT isnan(f.fare_amount) AND NOT isnan(f.total_amount)
  AND f.trip_duration_minutes > 0 AND f.trip_duration_minutes <= 180
  AND f.trip_distance > 0 AND f.trip_distance <= 100
  AND f.passenger_count >= 1 AND f.passenger_count <= 6
  AND f.fare_amount > 0 AND f.fare_amount <= 500
  AND f.total_amount > 0 AND f.total_amount <= 1000
  AND f.average_speed_mph >= 1 AND f.average_speed_mph <= 100
  AND f.fare_per_mile >= 1 AND f.fare_per_mile <= 100
