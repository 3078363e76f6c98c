-- Each plan's yearly revenue against the real one, pricing every trip under every plan.
WITH offered AS (
    SELECT *, unnest((
        SELECT list(p) FROM fare_plans p
        WHERE isfinite(customer_base) AND isfinite(block_fee)
          AND isfinite(summer_factor) AND isfinite(winter_factor)
    ), recursive := true)
    FROM {priced_trips}
    WHERE price IS NOT NULL
), repriced AS (
    SELECT plan_id, year(starttime)::INT AS year, price,
        if(payer = 'customer', customer_free_minutes, subscriber_free_minutes) AS free_minutes,
        (if(payer = 'customer', customer_base, 0)
            + block_fee * ceil(greatest(trip_minutes - free_minutes, 0) / 30))
            * [winter_factor, 1, summer_factor, 1][season_ord] AS plan_price
    FROM offered
)
SELECT plan_id, year,
    count(*) AS trips,
    sum(plan_price) AS plan_revenue,
    sum(price) AS actual_revenue,
    plan_revenue / nullif(actual_revenue, 0) AS revenue_ratio,
    count(*) FILTER (plan_price - price > 0.001) AS dearer_trips
FROM repriced
GROUP BY plan_id, year
