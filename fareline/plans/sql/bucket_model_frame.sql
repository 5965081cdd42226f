-- trip_id, the ten classifier inputs and the distance bucket, complete rows only.
SELECT trip_id, passenger_count, fare_amount, total_amount, trip_duration_minutes, pickup_hour,
       pickup_day_of_week, pickup_month, is_weekend, PULocationID, DOLocationID, trip_distance_bucket
FROM clean_trips
WHERE passenger_count IS NOT NULL AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND trip_duration_minutes IS NOT NULL AND NOT isnan(trip_duration_minutes)
  AND pickup_hour IS NOT NULL AND pickup_day_of_week IS NOT NULL AND pickup_month IS NOT NULL
  AND is_weekend IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND trip_distance_bucket IS NOT NULL
