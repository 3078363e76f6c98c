-- Seven-day revenue per payer, for the week from every midnight.
SELECT window_start, payer, count(*) AS trips, coalesce(sum(price), 0) AS revenue
FROM (
    SELECT payer, price, (starttime::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start
    FROM {priced_trips}
)
GROUP BY window_start, payer
