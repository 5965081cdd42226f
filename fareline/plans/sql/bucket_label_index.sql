-- Distance buckets numbered by frequency, most frequent 0, ties alphabetical.
SELECT trip_distance_bucket,
       CAST(row_number() OVER (ORDER BY count(*) DESC, trip_distance_bucket) - 1 AS DOUBLE) AS label_index,
       CAST(count(*) AS BIGINT) AS count
FROM bucket_model_frame
GROUP BY trip_distance_bucket
ORDER BY label_index
