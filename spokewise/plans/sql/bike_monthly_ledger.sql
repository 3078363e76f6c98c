-- Each bike's trips and fares per month.
WITH in_service AS (
    SELECT bikeid, unnest(generate_series(
        date_trunc('month', min(starttime)), max(starttime), INTERVAL 1 MONTH))::DATE AS month_start
    FROM trips
    WHERE bikeid IS NOT NULL
    GROUP BY bikeid
), ridden AS (
    SELECT *, date_trunc('month', starttime)::DATE AS month_start FROM {priced_trips}
), monthly AS (
    SELECT bikeid, month_start, count(starttime) AS trips, coalesce(sum(price), 0) AS revenue
    FROM in_service LEFT JOIN ridden USING (bikeid, month_start)
    GROUP BY bikeid, month_start
)
SELECT *,
    sum(revenue) OVER so_far AS running_revenue,
    running_revenue >= 554.995 AS price_earned,
    trips - lag(trips) OVER so_far AS trips_change
FROM monthly
WINDOW so_far AS (PARTITION BY bikeid ORDER BY month_start)
