-- Trips per route and period of the day, with median and 90th percentile minutes.
SELECT PULocationID, DOLocationID, pickup_period, count(*) AS trip_count,
       quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes
FROM (
  SELECT *, CASE WHEN pickup_hour BETWEEN 5 AND 10 THEN 'morning' WHEN pickup_hour BETWEEN 11 AND 15 THEN 'midday'
                 WHEN pickup_hour BETWEEN 16 AND 20 THEN 'evening_peak' ELSE 'night' END AS pickup_period
  FROM clean_trips
)
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY ALL
