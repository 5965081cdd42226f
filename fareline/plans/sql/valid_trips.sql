-- Enriched trips inside all seven validity ranges.
SELECT * FROM trip_features
WHERE trip_duration_minutes > 0 AND trip_duration_minutes <= 180
  AND trip_distance > 0 AND trip_distance <= 100
  AND passenger_count >= 1 AND passenger_count <= 6
  AND fare_amount > 0 AND fare_amount <= 500
  AND total_amount > 0 AND total_amount <= 1000
  AND average_speed_mph >= 1 AND average_speed_mph <= 100
  AND fare_per_mile >= 1 AND fare_per_mile <= 100
