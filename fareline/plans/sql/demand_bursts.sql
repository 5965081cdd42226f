-- Longest runs of a zone's events at most five minutes apart, late and early arrivals left out.
SELECT PULocationID, min(event_timestamp) AS burst_start, max(event_timestamp) AS burst_end, count(*) AS event_count
FROM (
  SELECT *, sum(begins) OVER (PARTITION BY PULocationID ORDER BY event_timestamp, event_id) AS burst
  FROM (
    SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER (PARTITION BY PULocationID ORDER BY event_timestamp, event_id)
                        <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS begins
    FROM (SELECT * FROM trip_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY micro_batch_id) = 1)
    WHERE PULocationID IS NOT NULL
      AND TIMESTAMPTZ '2025-03-03 00:00:00+00' + to_minutes((micro_batch_id + 1) * 10) - event_timestamp BETWEEN INTERVAL 0 HOUR AND INTERVAL 24 HOUR
  )
)
GROUP BY PULocationID, burst
