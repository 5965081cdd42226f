-- Largest distance between the distributions of each feature in training rows and in events.
SELECT feature, sum(seen)::BIGINT AS event_count, (SELECT count(*) FROM trip_events) - sum(seen)::BIGINT AS null_count, max(abs(trained_share - seen_share)) AS drift
FROM (
  SELECT feature, seen,
         sum(trained) OVER ordered / sum(trained) OVER whole AS trained_share, sum(seen) OVER ordered / sum(seen) OVER whole AS seen_share
  FROM (
    SELECT feature, value, count(*) FILTER (is_event) AS seen, count(*) FILTER (NOT is_event) AS trained
    FROM (
      SELECT *, false AS is_event FROM (
    SELECT 'passenger_count' AS feature, CAST(passenger_count AS DOUBLE) AS value FROM fare_model_frame
    UNION ALL
    SELECT 'trip_distance' AS feature, CAST(trip_distance AS DOUBLE) AS value FROM fare_model_frame
    UNION ALL
    SELECT 'pickup_hour' AS feature, CAST(pickup_hour AS DOUBLE) AS value FROM fare_model_frame
    UNION ALL
    SELECT 'pickup_day_of_week' AS feature, CAST(pickup_day_of_week AS DOUBLE) AS value FROM fare_model_frame
    UNION ALL
    SELECT 'pickup_month' AS feature, CAST(pickup_month AS DOUBLE) AS value FROM fare_model_frame
    UNION ALL
    SELECT 'is_weekend' AS feature, CAST(is_weekend AS DOUBLE) AS value FROM fare_model_frame
    UNION ALL
    SELECT 'PULocationID' AS feature, CAST(PULocationID AS DOUBLE) AS value FROM fare_model_frame
    UNION ALL
    SELECT 'DOLocationID' AS feature, CAST(DOLocationID AS DOUBLE) AS value FROM fare_model_frame
      )
      UNION ALL
      SELECT *, true AS is_event FROM (
    SELECT 'passenger_count' AS feature, CAST(passenger_count AS DOUBLE) AS value FROM trip_events
    UNION ALL
    SELECT 'trip_distance' AS feature, CAST(trip_distance AS DOUBLE) AS value FROM trip_events
    UNION ALL
    SELECT 'pickup_hour' AS feature, CAST(pickup_hour AS DOUBLE) AS value FROM trip_events
    UNION ALL
    SELECT 'pickup_day_of_week' AS feature, CAST(pickup_day_of_week AS DOUBLE) AS value FROM trip_events
    UNION ALL
    SELECT 'pickup_month' AS feature, CAST(pickup_month AS DOUBLE) AS value FROM trip_events
    UNION ALL
    SELECT 'is_weekend' AS feature, CAST(is_weekend AS DOUBLE) AS value FROM trip_events
    UNION ALL
    SELECT 'PULocationID' AS feature, CAST(PULocationID AS DOUBLE) AS value FROM trip_events
    UNION ALL
    SELECT 'DOLocationID' AS feature, CAST(DOLocationID AS DOUBLE) AS value FROM trip_events
      )
    )
    WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY feature, value
  )
  WINDOW ordered AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
)
GROUP BY feature
