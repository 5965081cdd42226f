-- trip_id, the nine fare inputs and the fare as label, complete rows only.
SELECT trip_id, passenger_count, trip_distance, trip_duration_minutes, pickup_hour, pickup_day_of_week, pickup_month, is_weekend, PULocationID, DOLocationID, fare_amount AS label
FROM clean_trips
WHERE passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND trip_duration_minutes IS NOT NULL AND NOT isnan(trip_duration_minutes)
  AND pickup_hour IS NOT NULL AND pickup_day_of_week IS NOT NULL AND pickup_month IS NOT NULL
  AND is_weekend IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
