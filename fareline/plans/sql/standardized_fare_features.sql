-- Fare inputs and label z-scored with their mean and floored population deviation.
SELECT f.trip_id, [(f.passenger_count - s.m_passenger_count) / s.passenger_count, (f.trip_distance - s.m_trip_distance) / s.trip_distance, (f.trip_duration_minutes - s.m_trip_duration_minutes) / s.trip_duration_minutes, (f.pickup_hour - s.m_pickup_hour) / s.pickup_hour, (f.pickup_day_of_week - s.m_pickup_day_of_week) / s.pickup_day_of_week, (f.pickup_month - s.m_pickup_month) / s.pickup_month, (f.is_weekend - s.m_is_weekend) / s.is_weekend, (f.PULocationID - s.m_PULocationID) / s.PULocationID, (f.DOLocationID - s.m_DOLocationID) / s.DOLocationID] AS standardized, (f.label - s.m_label) / s.label AS standardized_label
FROM fare_model_frame f, (SELECT avg(passenger_count) AS m_passenger_count, sqrt(greatest(var_pop(passenger_count), 1e-12)) AS passenger_count, avg(trip_distance) AS m_trip_distance, sqrt(greatest(var_pop(trip_distance), 1e-12)) AS trip_distance, avg(trip_duration_minutes) AS m_trip_duration_minutes, sqrt(greatest(var_pop(trip_duration_minutes), 1e-12)) AS trip_duration_minutes, avg(pickup_hour) AS m_pickup_hour, sqrt(greatest(var_pop(pickup_hour), 1e-12)) AS pickup_hour, avg(pickup_day_of_week) AS m_pickup_day_of_week, sqrt(greatest(var_pop(pickup_day_of_week), 1e-12)) AS pickup_day_of_week, avg(pickup_month) AS m_pickup_month, sqrt(greatest(var_pop(pickup_month), 1e-12)) AS pickup_month, avg(is_weekend) AS m_is_weekend, sqrt(greatest(var_pop(is_weekend), 1e-12)) AS is_weekend, avg(PULocationID) AS m_PULocationID, sqrt(greatest(var_pop(PULocationID), 1e-12)) AS PULocationID, avg(DOLocationID) AS m_DOLocationID, sqrt(greatest(var_pop(DOLocationID), 1e-12)) AS DOLocationID, avg(label) AS m_label, sqrt(greatest(var_pop(label), 1e-12)) AS label FROM fare_model_frame) s
