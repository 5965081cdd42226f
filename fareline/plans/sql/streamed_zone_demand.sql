-- Events per hour and pickup zone, each event once with the values of its first delivery.
SELECT date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS event_hour, PULocationID, count(*) AS trip_count
FROM (SELECT * FROM trip_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY micro_batch_id) = 1)
WHERE PULocationID IS NOT NULL
GROUP BY ALL
