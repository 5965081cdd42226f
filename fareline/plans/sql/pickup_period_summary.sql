-- Count, average fare, distance and duration of clean trips by period of the day.
SELECT pickup_period,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(round(CAST(avg(fare_amount) + 1e-6 * sign(avg(fare_amount)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_fare,
       CAST(round(CAST(avg(trip_distance) + 1e-6 * sign(avg(trip_distance)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_distance,
       CAST(round(CAST(avg(trip_duration_minutes) + 1e-6 * sign(avg(trip_duration_minutes)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_duration_minutes
FROM (SELECT *, CASE WHEN pickup_hour BETWEEN 5 AND 10 THEN 'morning' WHEN pickup_hour BETWEEN 11 AND 15 THEN 'midday' WHEN pickup_hour BETWEEN 16 AND 20 THEN 'evening_peak' WHEN pickup_hour IS NOT NULL THEN 'night' ELSE 'unknown' END AS pickup_period FROM clean_trips)
GROUP BY pickup_period
ORDER BY trip_count DESC, pickup_period
