-- Each clean trip with the last trip of its route that had ended when it began.
SELECT t.trip_id, t.fare_amount, c.trip_id AS comparable_trip_id, c.fare_amount AS comparable_fare
FROM clean_trips t
LEFT JOIN (
  SELECT PULocationID, DOLocationID, tpep_dropoff_datetime AS ended, max(trip_id) AS trip_id, arg_max(fare_amount, trip_id) AS fare_amount
  FROM clean_trips
  GROUP BY ALL
) c ON c.ended = (
  SELECT max(e.tpep_dropoff_datetime) FROM clean_trips e
  WHERE e.PULocationID = t.PULocationID AND e.DOLocationID = t.DOLocationID AND e.tpep_dropoff_datetime <= t.tpep_pickup_datetime
) AND c.PULocationID = t.PULocationID AND c.DOLocationID = t.DOLocationID
