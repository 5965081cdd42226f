-- Count and average estimated fare, distance and duration of all delivered events by period.
SELECT pickup_period,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(round(CAST(avg(estimated_fare) + 1e-6 * sign(avg(estimated_fare)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_estimated_fare,
       CAST(round(CAST(avg(trip_distance) + 1e-6 * sign(avg(trip_distance)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_distance,
       CAST(round(CAST(avg(trip_duration_minutes) + 1e-6 * sign(avg(trip_duration_minutes)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_duration_minutes
FROM enriched_trip_events
GROUP BY pickup_period
ORDER BY trip_count DESC, pickup_period
