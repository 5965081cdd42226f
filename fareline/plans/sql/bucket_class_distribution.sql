-- Rows per distance bucket among rows usable by both models, largest first.
SELECT trip_distance_bucket, CAST(count(*) AS BIGINT) AS count
FROM fare_model_frame f JOIN bucket_model_frame b USING (trip_id)
GROUP BY trip_distance_bucket
ORDER BY count DESC, trip_distance_bucket
