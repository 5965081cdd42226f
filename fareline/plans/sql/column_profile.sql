-- Type, row count and null count of each clean-table column.
SELECT CAST(1 AS INTEGER) AS position, 'trip_id' AS "column", 'bigint' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(trip_id IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'tpep_pickup_datetime' AS "column", 'timestamp_ntz' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(tpep_pickup_datetime IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'tpep_dropoff_datetime' AS "column", 'timestamp_ntz' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(tpep_dropoff_datetime IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'passenger_count' AS "column", 'bigint' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(passenger_count IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'trip_distance' AS "column", 'double' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(trip_distance IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'PULocationID' AS "column", 'int' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(PULocationID IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'DOLocationID' AS "column", 'int' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(DOLocationID IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'payment_type' AS "column", 'bigint' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(payment_type IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'fare_amount' AS "column", 'double' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(fare_amount IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'tip_amount' AS "column", 'double' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(tip_amount IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'tolls_amount' AS "column", 'double' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(tolls_amount IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'total_amount' AS "column", 'double' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(total_amount IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'trip_duration_minutes' AS "column", 'double' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(trip_duration_minutes IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'pickup_hour' AS "column", 'int' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(pickup_hour IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'pickup_day_of_week' AS "column", 'int' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(pickup_day_of_week IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'pickup_month' AS "column", 'int' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(pickup_month IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'is_weekend' AS "column", 'int' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(is_weekend IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'fare_per_mile' AS "column", 'double' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(fare_per_mile IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(19 AS INTEGER) AS position, 'average_speed_mph' AS "column", 'double' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(average_speed_mph IS NULL) AS BIGINT) AS null_count FROM clean_trips
UNION ALL
SELECT CAST(20 AS INTEGER) AS position, 'trip_distance_bucket' AS "column", 'string' AS dtype, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(trip_distance_bucket IS NULL) AS BIGINT) AS null_count FROM clean_trips
ORDER BY position
