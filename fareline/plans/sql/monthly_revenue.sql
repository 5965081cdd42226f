-- Count, revenue, average total and distance of clean trips by pickup month.
SELECT pickup_month,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(round(CAST(sum(total_amount) + 1e-6 * sign(sum(total_amount)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS total_revenue,
       CAST(round(CAST(avg(total_amount) + 1e-6 * sign(avg(total_amount)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_total_amount,
       CAST(round(CAST(avg(trip_distance) + 1e-6 * sign(avg(trip_distance)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_distance
FROM clean_trips
GROUP BY pickup_month
ORDER BY pickup_month
