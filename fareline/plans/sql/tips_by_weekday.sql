-- Card trips of each weekday, those with a tip, and the largest tip.
SELECT pickup_day_of_week,
       count(*) AS card_trips,
       count(*) FILTER (tip_amount > 0) AS tipped_trips,
       max(tip_amount) AS largest_tip
FROM clean_trips
WHERE payment_type = 1
GROUP BY ALL
ORDER BY pickup_day_of_week
