-- Count and average estimated fare and distance of each delivery batch.
SELECT micro_batch_id,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(round(CAST(avg(estimated_fare) + 1e-6 * sign(avg(estimated_fare)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_estimated_fare,
       CAST(round(CAST(avg(trip_distance) + 1e-6 * sign(avg(trip_distance)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_distance
FROM enriched_trip_events
GROUP BY micro_batch_id
ORDER BY micro_batch_id
