-- The most trips under way at once per pickup zone and date, and the first instant with that many.
SELECT * FROM (
  WITH moments AS (
    SELECT DISTINCT PULocationID, CAST(moment AS DATE) AS service_date, moment
    FROM (
      SELECT PULocationID, tpep_pickup_datetime AS moment FROM clean_trips
      UNION ALL
      SELECT PULocationID, date_trunc('day', tpep_dropoff_datetime) FROM clean_trips
      WHERE date_trunc('day', tpep_dropoff_datetime) > tpep_pickup_datetime AND date_trunc('day', tpep_dropoff_datetime) < tpep_dropoff_datetime
    )
    WHERE PULocationID IS NOT NULL
  ), busy AS (
    SELECT m.PULocationID, m.service_date, m.moment, count(*) AS trips
    FROM moments m
    JOIN clean_trips t ON t.PULocationID = m.PULocationID AND t.tpep_pickup_datetime <= m.moment AND m.moment < t.tpep_dropoff_datetime
    GROUP BY ALL
  )
  SELECT PULocationID, service_date, trips AS peak_trips, min(moment) AS peak_time
  FROM busy
  WHERE (PULocationID, service_date, trips) IN (SELECT (PULocationID, service_date, max(trips)) FROM busy GROUP BY PULocationID, service_date)
  GROUP BY ALL
)
