-- The nine fare inputs of each model row as one ordered list of doubles.
SELECT trip_id, [CAST(passenger_count AS DOUBLE), CAST(trip_distance AS DOUBLE), CAST(trip_duration_minutes AS DOUBLE), CAST(pickup_hour AS DOUBLE), CAST(pickup_day_of_week AS DOUBLE), CAST(pickup_month AS DOUBLE), CAST(is_weekend AS DOUBLE), CAST(PULocationID AS DOUBLE), CAST(DOLocationID AS DOUBLE)] AS features, label
FROM fare_model_frame
