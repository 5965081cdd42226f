-- Trips leaving and reaching each zone per hour, and the balance since midnight.
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY LocationID, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS day_balance
FROM (
  SELECT LocationID, CAST(date_trunc('hour', moment) AS TIMESTAMP) AS hour_start, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
  FROM (
    SELECT PULocationID AS LocationID, tpep_pickup_datetime AS moment, true AS leaves FROM clean_trips
    UNION ALL
    SELECT DOLocationID, tpep_dropoff_datetime, false FROM clean_trips
  )
  WHERE LocationID IS NOT NULL
  GROUP BY ALL
)
