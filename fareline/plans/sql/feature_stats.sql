-- Count, mean and floored population deviation of each fare input and the label.
SELECT CAST(1 AS INTEGER) AS position, 'passenger_count' AS "column", CAST(count(*) AS BIGINT) AS row_count, avg(passenger_count) AS mean, sqrt(greatest(var_pop(passenger_count), 1e-12)) AS std FROM fare_model_frame
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'trip_distance' AS "column", CAST(count(*) AS BIGINT) AS row_count, avg(trip_distance) AS mean, sqrt(greatest(var_pop(trip_distance), 1e-12)) AS std FROM fare_model_frame
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'trip_duration_minutes' AS "column", CAST(count(*) AS BIGINT) AS row_count, avg(trip_duration_minutes) AS mean, sqrt(greatest(var_pop(trip_duration_minutes), 1e-12)) AS std FROM fare_model_frame
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'pickup_hour' AS "column", CAST(count(*) AS BIGINT) AS row_count, avg(pickup_hour) AS mean, sqrt(greatest(var_pop(pickup_hour), 1e-12)) AS std FROM fare_model_frame
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'pickup_day_of_week' AS "column", CAST(count(*) AS BIGINT) AS row_count, avg(pickup_day_of_week) AS mean, sqrt(greatest(var_pop(pickup_day_of_week), 1e-12)) AS std FROM fare_model_frame
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'pickup_month' AS "column", CAST(count(*) AS BIGINT) AS row_count, avg(pickup_month) AS mean, sqrt(greatest(var_pop(pickup_month), 1e-12)) AS std FROM fare_model_frame
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'is_weekend' AS "column", CAST(count(*) AS BIGINT) AS row_count, avg(is_weekend) AS mean, sqrt(greatest(var_pop(is_weekend), 1e-12)) AS std FROM fare_model_frame
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'PULocationID' AS "column", CAST(count(*) AS BIGINT) AS row_count, avg(PULocationID) AS mean, sqrt(greatest(var_pop(PULocationID), 1e-12)) AS std FROM fare_model_frame
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'DOLocationID' AS "column", CAST(count(*) AS BIGINT) AS row_count, avg(DOLocationID) AS mean, sqrt(greatest(var_pop(DOLocationID), 1e-12)) AS std FROM fare_model_frame
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'label' AS "column", CAST(count(*) AS BIGINT) AS row_count, avg(label) AS mean, sqrt(greatest(var_pop(label), 1e-12)) AS std FROM fare_model_frame
ORDER BY position
