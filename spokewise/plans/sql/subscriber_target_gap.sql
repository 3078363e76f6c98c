-- What an 80% subscriber share would have taken in each year.
WITH converted AS (
    SELECT * REPLACE ('Subscriber' AS usertype) FROM trips WHERE usertype = 'Customer'
), as_subscribers AS (
    WITH trips AS (SELECT * FROM converted)
    SELECT year(starttime)::INT AS year, avg(price) AS subscriber_fare
    FROM {priced_trips}
    GROUP BY 1
), years AS (
    SELECT year(starttime)::INT AS year, count(*) AS trips, sum(is_subscriber) AS subscribers,
        count(*) FILTER (payer = 'customer') AS customers,
        avg(price) FILTER (payer = 'customer') AS customer_fare
    FROM {priced_trips}
    GROUP BY 1
)
SELECT year, years.trips, 100 * subscribers / years.trips AS subscriber_pct,
    least(greatest((4 * years.trips + 4) // 5 - subscribers, 0), customers)::BIGINT
        AS trips_to_convert,
    trips_to_convert * coalesce(customer_fare - subscriber_fare, 0) AS fares_lost,
    fares_lost / CASE WHEN year BETWEEN 2013 AND 2015 THEN 75e0
                      WHEN year BETWEEN 2016 AND 2019 THEN 12 * 9.95e0 END
        AS subscriptions_to_break_even
FROM years LEFT JOIN as_subscribers USING (year)
