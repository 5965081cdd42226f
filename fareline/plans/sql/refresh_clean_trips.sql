-- Clean trips per month, divided at the median trip id.
SELECT pickup_month, count(*) AS trip_count, count(*) FILTER (trip_id <= middle) AS first_count, count(*) FILTER (trip_id > middle) AS added_count
FROM clean_trips, (SELECT quantile_disc(trip_id, 0.5) AS middle FROM yellow_trips)
GROUP BY pickup_month
