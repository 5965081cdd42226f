-- Estimated duration and fixed-tariff fare for each clean trip.
SELECT trip_id, estimated_duration_minutes,
       CAST(round(CAST(3.00 + 2.65 * trip_distance + 0.35 * estimated_duration_minutes + 1.25 * is_weekend + 1e-6 * sign(3.00 + 2.65 * trip_distance + 0.35 * estimated_duration_minutes + 1.25 * is_weekend) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS estimated_fare
FROM (
  SELECT trip_id, trip_distance, is_weekend,
         CAST(round(CAST(4 * trip_distance + (pickup_hour % 5) + 3 + 1e-6 * sign(4 * trip_distance + (pickup_hour % 5) + 3) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS estimated_duration_minutes
  FROM clean_trips
)
