-- RMSE, MAE and R2 of the fixed tariff against actual fares of clean trips.
SELECT CAST(count(*) AS BIGINT) AS row_count,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       avg(abs(label - prediction)) AS mae,
       1 - sum((label - prediction) * (label - prediction)) / NULLIF(var_pop(label) * count(*), 0) AS r2
FROM (SELECT fare_amount AS label, CAST(round(CAST(3.00 + 2.65 * trip_distance + 0.35 * trip_duration_minutes + 1.25 * is_weekend + 1e-6 * sign(3.00 + 2.65 * trip_distance + 0.35 * trip_duration_minutes + 1.25 * is_weekend) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS prediction FROM clean_trips)
