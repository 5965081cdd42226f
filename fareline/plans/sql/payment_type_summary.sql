-- Count, average total, tip and distance of clean trips by payment type, largest first.
SELECT payment_type,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(round(CAST(avg(total_amount) + 1e-6 * sign(avg(total_amount)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_total_amount,
       CAST(round(CAST(avg(tip_amount) + 1e-6 * sign(avg(tip_amount)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_tip_amount,
       CAST(round(CAST(avg(trip_distance) + 1e-6 * sign(avg(trip_distance)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_distance
FROM clean_trips
GROUP BY payment_type
ORDER BY trip_count DESC, payment_type
