-- Fare inputs divided by their sample standard deviation, without centring.
SELECT f.trip_id, [CASE WHEN s.passenger_count = 0 THEN 0.0 ELSE f.passenger_count / s.passenger_count END, CASE WHEN s.trip_distance = 0 THEN 0.0 ELSE f.trip_distance / s.trip_distance END, CASE WHEN s.trip_duration_minutes = 0 THEN 0.0 ELSE f.trip_duration_minutes / s.trip_duration_minutes END, CASE WHEN s.pickup_hour = 0 THEN 0.0 ELSE f.pickup_hour / s.pickup_hour END, CASE WHEN s.pickup_day_of_week = 0 THEN 0.0 ELSE f.pickup_day_of_week / s.pickup_day_of_week END, CASE WHEN s.pickup_month = 0 THEN 0.0 ELSE f.pickup_month / s.pickup_month END, CASE WHEN s.is_weekend = 0 THEN 0.0 ELSE f.is_weekend / s.is_weekend END, CASE WHEN s.PULocationID = 0 THEN 0.0 ELSE f.PULocationID / s.PULocationID END, CASE WHEN s.DOLocationID = 0 THEN 0.0 ELSE f.DOLocationID / s.DOLocationID END] AS scaled_features, f.label
FROM fare_model_frame f,
     (SELECT stddev_samp(passenger_count) AS passenger_count, stddev_samp(trip_distance) AS trip_distance,
             stddev_samp(trip_duration_minutes) AS trip_duration_minutes, stddev_samp(pickup_hour) AS pickup_hour,
             stddev_samp(pickup_day_of_week) AS pickup_day_of_week, stddev_samp(pickup_month) AS pickup_month,
             stddev_samp(is_weekend) AS is_weekend, stddev_samp(PULocationID) AS PULocationID,
             stddev_samp(DOLocationID) AS DOLocationID
      FROM fare_model_frame) s
