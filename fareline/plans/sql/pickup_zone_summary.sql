-- Trips, revenue, average fare and distance per pickup zone with trimmed zone names and trip share.
SELECT t.PULocationID,
       trim(z.Borough) AS borough,
       trim(z.Zone) AS zone,
       trim(z.service_zone) AS service_zone,
       t.trip_count,
       CAST(round(CAST(t.revenue + 1e-6 * sign(t.revenue) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS total_revenue,
       CAST(round(CAST(t.fare + 1e-6 * sign(t.fare) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_fare,
       CAST(round(CAST(t.distance + 1e-6 * sign(t.distance) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_distance,
       t.trip_count / sum(t.trip_count) OVER () AS trip_share
FROM (
  SELECT PULocationID, CAST(count(*) AS BIGINT) AS trip_count, sum(total_amount) AS revenue,
         avg(fare_amount) AS fare, avg(trip_distance) AS distance
  FROM clean_trips GROUP BY PULocationID
) t
LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
ORDER BY t.trip_count DESC, t.PULocationID
