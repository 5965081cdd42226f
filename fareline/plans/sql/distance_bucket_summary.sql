-- Count, average fare and duration of clean trips by distance bucket.
SELECT trip_distance_bucket,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(round(CAST(avg(fare_amount) + 1e-6 * sign(avg(fare_amount)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_fare,
       CAST(round(CAST(avg(trip_duration_minutes) + 1e-6 * sign(avg(trip_duration_minutes)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_duration_minutes
FROM clean_trips
GROUP BY trip_distance_bucket
ORDER BY trip_distance_bucket
