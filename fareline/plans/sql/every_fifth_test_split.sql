-- Zero-based position in trip_id order; positions divisible by 5 are test.
SELECT trip_id, position, CASE WHEN position % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM (SELECT trip_id, CAST(row_number() OVER (ORDER BY trip_id) - 1 AS BIGINT) AS position FROM fare_model_frame)
ORDER BY trip_id
