-- The fleet as it is, and with 40% premium bikes at today's bikes or today's trips.
WITH categories AS (
    SELECT category, starts_with(category, 'Премиум') AS is_premium, count(*)::DOUBLE AS now,
        avg(total_trips) AS mean_trips, avg(bike_price) AS mean_price, avg(profit) AS mean_profit
    FROM {bike_unit_economics}
    GROUP BY ALL
), target AS (
    SELECT *, if(is_premium, 0.4, 0.6) * now / sum(now) OVER (PARTITION BY is_premium) AS share
    FROM categories
    QUALIFY bool_or(is_premium) OVER ()
), fleets AS (
    SELECT 'current' AS scenario, category, now AS size FROM categories
    UNION ALL
    SELECT 'same_bikes', category, share * sum(now) OVER () FROM target
    UNION ALL
    SELECT 'same_trips', category,
        share * sum(now * mean_trips) OVER () / sum(share * mean_trips) OVER ()
    FROM target
)
SELECT scenario, coalesce(category, 'all') AS category, sum(size) AS bikes,
    sum(size * mean_trips) AS trips,
    sum(size * mean_price) AS investment,
    sum(size * mean_profit) AS profit,
    100 * profit / investment AS roi_percent
FROM fleets JOIN categories USING (category)
GROUP BY scenario, ROLLUP (category)
