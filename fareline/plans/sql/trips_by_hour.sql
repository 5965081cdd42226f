-- Demand, fare, duration and distance of clean trips by pickup hour.
SELECT pickup_hour,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(round(CAST(avg(fare_amount) + 1e-6 * sign(avg(fare_amount)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_fare,
       CAST(round(CAST(avg(trip_duration_minutes) + 1e-6 * sign(avg(trip_duration_minutes)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_duration_minutes,
       CAST(round(CAST(avg(trip_distance) + 1e-6 * sign(avg(trip_distance)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_distance
FROM clean_trips
GROUP BY pickup_hour
ORDER BY pickup_hour
