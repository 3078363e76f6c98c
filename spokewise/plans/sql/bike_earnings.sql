-- Each bike's trips, service time and revenues.
WITH fares AS (
    SELECT bikeid,
        min(starttime) AS first_start,
        max(starttime) AS last_start,
        (epoch_us(last_start) - epoch_us(first_start)) // 86400000000 + 1 AS active_days,
        coalesce(sum(price), 0) AS trip_revenue
    FROM {priced_trips}
    GROUP BY bikeid
)
SELECT bikeid, total_trips, first_start, last_start, active_days, trip_revenue,
    subscription_revenue, trip_revenue + subscription_revenue AS total_revenue
FROM fares JOIN {subscription_allocation} USING (bikeid)
