-- Minimum and maximum of passengers, distance, fare and total over raw trips.
SELECT min(passenger_count) AS min_passenger_count, max(passenger_count) AS max_passenger_count,
       min(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) AS min_trip_distance, CASE WHEN count_if(isnan(trip_distance)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE max(trip_distance) END AS max_trip_distance,
       min(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS min_fare_amount, CASE WHEN count_if(isnan(fare_amount)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE max(fare_amount) END AS max_fare_amount,
       min(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS min_total_amount, CASE WHEN count_if(isnan(total_amount)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE max(total_amount) END AS max_total_amount
FROM yellow_trips
