-- Each delivered event with estimated duration, estimated fare and pickup period.
SELECT *,
       CAST(round(CAST(3.00 + 2.65 * trip_distance + 0.35 * trip_duration_minutes + 1.25 * is_weekend + 1e-6 * sign(3.00 + 2.65 * trip_distance + 0.35 * trip_duration_minutes + 1.25 * is_weekend) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS estimated_fare,
       CASE WHEN pickup_hour BETWEEN 5 AND 10 THEN 'morning' WHEN pickup_hour BETWEEN 11 AND 15 THEN 'midday' WHEN pickup_hour BETWEEN 16 AND 20 THEN 'evening_peak' WHEN pickup_hour IS NOT NULL THEN 'night' ELSE 'unknown' END AS pickup_period
FROM (SELECT *, CAST(round(CAST(4 * trip_distance + (pickup_hour % 5) + 3 + 1e-6 * sign(4 * trip_distance + (pickup_hour % 5) + 3) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS trip_duration_minutes FROM trip_events)
