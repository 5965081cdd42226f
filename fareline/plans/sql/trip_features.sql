-- Every projected trip with its eight derived features (Sunday = 1 weekdays).
SELECT *,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(dayofweek(tpep_pickup_datetime) IN (0, 6) AS INTEGER) AS is_weekend,
       fare_amount / NULLIF(trip_distance, 0) AS fare_per_mile,
       trip_distance / NULLIF(trip_duration_minutes / 60.0::DOUBLE, 0) AS average_speed_mph,
       CASE WHEN trip_distance < 2 THEN 'short'
            WHEN trip_distance < 8 THEN 'medium'
            WHEN trip_distance IS NOT NULL THEN 'long' END AS trip_distance_bucket
FROM (
  SELECT *,
         CAST(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE)
           / 60000000.0::DOUBLE AS trip_duration_minutes
  FROM trip_columns
)
