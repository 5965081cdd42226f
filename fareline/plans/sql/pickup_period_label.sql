-- Period of the day of each trip's pickup hour.
SELECT trip_id, pickup_hour, CASE WHEN pickup_hour BETWEEN 5 AND 10 THEN 'morning' WHEN pickup_hour BETWEEN 11 AND 15 THEN 'midday' WHEN pickup_hour BETWEEN 16 AND 20 THEN 'evening_peak' WHEN pickup_hour IS NOT NULL THEN 'night' ELSE 'unknown' END AS pickup_period
FROM trip_features
