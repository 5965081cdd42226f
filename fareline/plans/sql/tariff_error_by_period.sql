-- Tariff error per period of the day.
SELECT pickup_period,
       CAST(count(*) AS BIGINT) AS trip_count,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       avg(abs(label - prediction)) AS mae,
       avg(label - prediction) AS mean_error
FROM (SELECT CASE WHEN pickup_hour BETWEEN 5 AND 10 THEN 'morning' WHEN pickup_hour BETWEEN 11 AND 15 THEN 'midday' WHEN pickup_hour BETWEEN 16 AND 20 THEN 'evening_peak' WHEN pickup_hour IS NOT NULL THEN 'night' ELSE 'unknown' END AS pickup_period, fare_amount AS label, CAST(round(CAST(3.00 + 2.65 * trip_distance + 0.35 * trip_duration_minutes + 1.25 * is_weekend + 1e-6 * sign(3.00 + 2.65 * trip_distance + 0.35 * trip_duration_minutes + 1.25 * is_weekend) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS prediction FROM clean_trips)
GROUP BY pickup_period
ORDER BY pickup_period
